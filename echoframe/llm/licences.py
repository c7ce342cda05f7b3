"""Licence notices in documents.

A logistic regression over word n-grams tells for each paragraph which family of
licences it belongs to, or that it is unknown. It is trained on the notices
below and on other text, with an L1 penalty that leaves few n-grams with a
weight; a paragraph without any of their words is unknown, so most texts are
passed over after one look at their words. The probabilities are calibrated on
wordings kept out of training. A prediction is confirmed if the paragraph has
most n-grams of a notice or name of that family, or is part of one.

Lines that are broken within a sentence are joined to one paragraph first.
Everything runs as DataFrame operations and Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.tables import table, written

UNKNOWN = "unknown"
#: Names and identifiers of each family, separated by "|".
NAMES = {
    "AGPL": "GNU Affero General Public License|AGPL-3.0-only|AGPL-3.0-or-later|GNU AGPL v3|AGPLv3",
    "Apache": "Apache License, Version 2.0|Apache License 2.0|Apache-2.0|Apache License",
    "Boost": "Boost Software License, Version 1.0|BSL-1.0",
    "BSD": "BSD 3-Clause License|BSD 2-Clause License|BSD-3-Clause|BSD-2-Clause|BSD License",
    "CC BY": "Creative Commons Attribution 4.0 International License|CC BY 4.0|CC BY 3.0",
    "CC BY-NC": "Creative Commons Attribution-NonCommercial 4.0 International License|CC BY-NC 4.0|CC BY-NC 3.0",
    "CC BY-NC-ND": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License|CC BY-NC-ND 4.0|CC BY-NC-ND 3.0",
    "CC BY-NC-SA": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License|CC BY-NC-SA 4.0|CC BY-NC-SA 3.0",
    "CC BY-ND": "Creative Commons Attribution-NoDerivatives 4.0 International License|CC BY-ND 4.0|CC BY-ND 3.0",
    "CC BY-SA": "Creative Commons Attribution-ShareAlike 4.0 International License|CC BY-SA 4.0|CC BY-SA 3.0",
    "CC0": "CC0 1.0 Universal|CC0-1.0|Creative Commons Zero",
    "EPL": "Eclipse Public License 2.0|EPL-2.0|EPL-1.0|Eclipse Public License",
    "GPL": "GNU General Public License|GPL-2.0-only|GPL-2.0-or-later|GPL-3.0-or-later|GNU GPL v3|GPLv2|GPLv3",
    "ISC": "ISC License|ISC",
    "LGPL": "GNU Lesser General Public License|GNU Library General Public License|LGPL-2.1-only|LGPL-2.1-or-later|LGPL-3.0-or-later|LGPLv3",
    "MIT": "MIT License|MIT",
    "MPL": "Mozilla Public License 2.0|Mozilla Public License, v. 2.0|MPL-2.0|Mozilla Public License",
    "Unlicense": "The Unlicense|Unlicense",
}
#: How texts refer to a licence by name.
WORDINGS = (
    "Released under the {}.", "Licensed under the {}.", "Licensed under {}, see the file for details.",
    "This project is licensed under the terms of the {}.", "This work is licensed under a {}.", "The source is available under the {}.",
    "Distributed under the {}, version 3.", "You may use the data under the terms of the {}.", "SPDX-License-Identifier: {}", "License: {}",
)
#: Passages of licences and their usual notices, which often don't name them.
NOTICES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met."),
    ("Apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
             "License as published by the Free Software Foundation."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("Boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
              "documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("proprietary", "All rights reserved."),
    ("proprietary", "No part of this publication may be reproduced without permission."),
)
#: Text that shares words with notices and is none, and licences of no family above.
OTHER_TEXT = (
    "She renewed her driving licence last week.", "The restaurant lost its liquor license after the inspection.",
    "The general told the public about the new software.", "All seats are reserved for members of the club.",
    "He studied at MIT before he joined the foundation.", "An Apache helicopter landed near the village.",
    "You need permission to park here without a permit.", "Human rights groups criticised the new version of the law.",
    "The work was published in the source cited above.", "Please read the terms of use of this web site.",
    "Copyright law differs from country to country.", "The common law of the creative arts is a matter of dispute.",
    "A free copy of the program was handed out at the door.", "The file could not be opened by this version.",
    "Researchers at MIT have licensed the patent to a company.", "The licence fee pays for public television.",
    "An eclipse of the sun drew the general public to the hill.", "This software is licensed under a commercial agreement.",
    "Released under the Example Company Software License.", "Licensed under the terms of our customer agreement, version 2.0.",
    "The album was released under the name of his brother.", "The library is free and open to the public.",
    "International attribution of the attack is difficult.", "The fishing license is available at the office.",
)
_STOP = ("the a an of in to and or is are was be this that these it its with for on under as at from you your he she "
         "his her not may can any here before after").split()
#: Paragraphs of the corpus that serve as further examples of other text.
CORPUS_ROWS = 2_000
#: Candidates for the calibration: probabilities are evened out above 1, and sharpened below.
TEMPERATURES = (0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0)
#: Least probability of a family, and least share of a notice's n-grams, for a finding.
LEAST_PROBABILITY, LEAST_SHARE = 0.5, 0.7


def _words(text: Column) -> Column:
    """Lower-case words without stop words, in order, with one spelling of "license"."""
    found = F.split(F.regexp_replace(F.lower(text), "licence", "license"), r"[^\p{L}\p{N}]+")
    return F.filter(found, lambda word: ~word.isin("", *_STOP))


def _ngrams(words: Column) -> Column:
    """The distinct words and pairs of neighbours."""
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _paragraphs(text: Column) -> Column:
    """The lines of a text, where a line goes on after a break that no sentence end, colon or blank line precedes."""
    return F.split(F.regexp_replace(text, r"(?<![.!?:][^\p{L}\p{N}\n]{0,4})(?<!\s)[ \t\r]*\n(?=[ \t]*\S)", " "), "\n")


def _listed(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """(family, text) from constants, as SQL literals."""
    return spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(a).alias("family"), F.lit(b).alias("text")) for a, b in rows))))


def _names(spark: SparkSession) -> DataFrame:
    """(family, text) for each name of a licence."""
    return _listed(spark, [(family, name) for family, names in NAMES.items() for name in names.split("|")])


def _worded(names: DataFrame) -> DataFrame:
    """(family, wording, text): each name in each wording."""
    return names.select("family", F.explode(F.array(*map(F.lit, WORDINGS))).alias("wording"), "text").select(
        "family", "wording", F.expr("replace(wording, '{}', text)").alias("text"))


def _templates(spark: SparkSession) -> DataFrame:
    """(family, notices): the n-grams of each notice and name. Names as short as "MIT" count only as part of a wording."""
    names, short = _names(spark), F.length("text") <= 3
    return (_listed(spark, list(NOTICES)).union(names.where(~short)).union(_worded(names.where(short)).select("family", "text"))
            .groupBy("family").agg(F.collect_list(_ngrams(_words(F.col("text")))).alias("notices")))


class LicenceModel:
    """A trained classifier with its n-grams, families and calibration."""

    def __init__(self, counter: CountVectorizerModel, classifier: LogisticRegressionModel, families: list[str], temperature: float):
        self.counter, self.classifier, self.families, self.temperature = counter, classifier, families, temperature
        weights = classifier.coefficientMatrix.toArray()
        used = [term for term, weight in zip(counter.vocabulary, (weights[1:] - weights[0]).max(axis=0)) if weight > 0]
        #: One word of each n-gram that speaks for a family rather than for the unknown class.
        self.signals = sorted({max(term.split(), key=len) for term in used})

    def predicted(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``ngrams``) and their ``family`` and ``probability``."""
        raw = self.classifier.transform(self.counter.transform(rows))
        return _most_likely(raw.withColumn("raw", vector_to_array("rawPrediction"))
                            .drop("features", "rawPrediction", "probability", "prediction"), self.families, self.temperature)


def _most_likely(rows: DataFrame, families: list[str], temperature: float) -> DataFrame:
    scaled = F.transform("raw", lambda x: F.exp((x - F.array_max("raw")) / temperature))
    return (rows.withColumn("probability", 1 / F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x))
            .withColumn("family", F.element_at(F.array(*map(F.lit, families)), F.array_position("raw", F.array_max("raw")).cast("int")))
            .drop("raw"))


def fit_licences(docs: DataFrame, corpus_rows: int = CORPUS_ROWS) -> LicenceModel:
    """A model from the notices, the other text, and at most ``corpus_rows`` texts' first paragraphs of ``docs``.

    The corpus examples are chosen by a hash of the id; those with a whole word
    of a notice's own vocabulary are left out, as they may be notices.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *sorted({*NAMES, *(family for family, _ in NOTICES)})]
    # ``wording`` tells examples apart that are variants of each other: all of them calibrate, or none.
    named = _worded(_names(spark))
    # Passages also in part, as texts often quote or break them.
    half = F.expr("split(text, ' ')"), F.expr("int(size(split(text, ' ')) / 2)")
    parts = [F.concat(F.lit("Copyright 2020 the authors. "), "text"), F.concat("text", F.lit(" See the file for details.")),
             *(F.when(half[1] > 5, F.array_join(F.slice(half[0], start, half[1]), " ")).otherwise(F.col("text")) for start in (F.lit(1), half[1] + 1))]
    notices = _listed(spark, list(NOTICES)).select("family", F.col("text").alias("wording"), F.explode(F.array("text", *parts)).alias("text"))
    others = _listed(spark, [(UNKNOWN, text) for text in OTHER_TEXT]).select("family", F.col("text").alias("wording"), "text")
    marks = F.array(*map(F.lit, ("license", "licensed", "licence", "rights", "reserved", "copyright", "permission")))
    prose = (docs.select("doc_id", F.substring_index(F.coalesce("text", F.lit("")), "\n", 1).alias("text"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(corpus_rows)
             .where(~F.arrays_overlap(_words(F.col("text")), marks)).select(F.lit(UNKNOWN).alias("family"), F.col("text").alias("wording"), "text"))
    place = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = written(named.union(notices).union(others).union(prose).select(
        place.cast("double").alias("label"), _ngrams(_words(F.col("text"))).alias("ngrams"),
        (F.xxhash64("wording") % 4 == 0).alias("calibrates"),
        F.when(F.col("wording").isin(*OTHER_TEXT), 2.0).when(F.col("family") == UNKNOWN, 0.1).otherwise(1.0).alias("weight"))
        .coalesce(1), "licence-examples").cache()
    # Only words of notices and of text like them count, so that prose around a notice doesn't speak against it.
    counter = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True, minDF=2, vocabSize=5_000).fit(rows.where("weight >= 1"))
    trainer = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.002, elasticNetParam=1.0, maxIter=60)
    counted = counter.transform(rows)

    # Calibration: the temperature under which a model of the other examples fits those kept out best.
    trial = trainer.fit(counted.where("not calibrates")).transform(counted.where("calibrates"))
    losses = (trial.where(F.col("label") < len(families)).select(vector_to_array("rawPrediction").alias("raw"), F.col("label").cast("int").alias("k"), "weight",
                           F.explode(F.array(*map(F.lit, TEMPERATURES))).alias("temperature"))
              .withColumn("own", (F.expr("raw[k]") - F.array_max("raw")) / F.col("temperature"))
              .withColumn("all", F.expr("aggregate(raw, 0d, (s, x) -> s + exp((x - array_max(raw)) / temperature))"))
              .groupBy("temperature").agg(F.sum(F.col("weight") * (F.log("all") - F.col("own"))).alias("loss")))
    best = losses.orderBy("loss", "temperature").first()
    model = LicenceModel(counter, trainer.fit(counted), families, best.temperature if best else 1.0)
    rows.unpersist()
    return model


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, paragraph, family, probability, share) of every confirmed notice in ``docs`` (doc_id, text).

    ``paragraph`` counts paragraphs from 0; ``share`` is the part of the most
    similar notice or name of the family, or of the paragraph if that is shorter,
    that both have in common. A paragraph has one family, the likeliest. Null and
    empty texts have no notices, and a repeated row has its notices again.
    """
    signals = F.array(*map(F.lit, model.signals)) if model.signals else F.array().cast("array<string>")
    words = F.split(F.regexp_replace(F.lower("text"), "licence", "license"), r"[^\p{L}\p{N}]+")
    likely = docs.select("doc_id", "text").where(F.arrays_overlap(words, signals))
    paragraphs = (likely.select("doc_id", F.posexplode(_paragraphs(F.col("text"))).alias("paragraph", "line"))
                  .withColumn("words", _words(F.col("line"))).where(F.arrays_overlap("words", signals))
                  .select("doc_id", "paragraph", _ngrams(F.col("words")).alias("ngrams")))
    found = model.predicted(paragraphs).where((F.col("family") != UNKNOWN) & (F.col("probability") >= LEAST_PROBABILITY))
    common = F.array_max(F.transform("notices", lambda notice: F.size(F.array_intersect(notice, "ngrams"))
                                     / F.least(F.size(notice), F.size("ngrams"))))
    return (found.join(F.broadcast(_templates(docs.sparkSession)), "family").withColumn("share", common).where(F.col("share") >= LEAST_SHARE)
            .select("doc_id", "paragraph", "family", "probability", "share"))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence families it names, sorted, and the number of notices."""
    docs = table(spark, tables_dir, "documents")
    found = written(licence_notices(docs, fit_licences(docs)), "licence-notices").groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_set("family")), ",").alias("families"), F.count("*").alias("n_notices"),
        F.min("probability").alias("least_probability"))
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn("n_notices", F.coalesce("n_notices", F.lit(0)))
