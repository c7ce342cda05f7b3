"""The training-text operators against brute force, on small invented documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from echoframe.llm import (additive_model, clause_grammar, components, exact_copies, jaccard_join, licences,
                           phrase_index, repeated_passages, simple8b, source_mix, token_files, url_rules)

DOCS = "doc_id long, text string, source string, score string, size string"  # the last two clash with names used inside
WORDS = "the river runs past seven quiet mills and turns every wheel twice before noon while nobody counts".split()


def _prose(seed: int, n: int) -> str:
    random = Random(seed)
    return " ".join(random.choice(WORDS) + str(random.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, and null, empty, blank and long ones."""
    base, passage = _prose(1, 120), _prose(2, 60)
    near = base.replace("river", "brook", 1)
    return [base, base, near, near.upper(), f"{_prose(3, 30)} {passage} {_prose(4, 30)}", f"{passage} {_prose(5, 50)}", None, "",
            " \n ", "one", "one", "a b c d e f g", "a b c d e f g h", "aé" * 300, _prose(6, 6000), "x" * 450]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "ab"[k % 2] if k % 5 else None, "s", "t") for k, t in enumerate(texts)], DOCS).repartition(3)


def _empty(docs):
    return docs.where("doc_id < 0")


def test_packed_integers_round_trip():
    random = np.random.default_rng(0)
    for values in ([], [0] * 700, [2 ** 64 - 1, 0, 2 ** 60, 2 ** 60 - 1], random.integers(0, 50_000, 1_001),
                   2 ** random.integers(0, 63, 999)):
        values = np.array(values, np.uint64)
        words, blocks = simple8b.pack(values)
        assert np.array_equal(simple8b.unpack(words, blocks, len(values)), values)


def test_token_files_hold_every_text_in_order(spark, docs, texts, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = docs.union(spark.createDataFrame([(90, "It's <|endoftext|> <|ENDOFTEXT|> e.g. a…, B.C!", "a", "", "")], DOCS))
    token_files.write_token_files(odd, str(tmp_path / "tokens"), file)
    got = {r.doc_id: r for r in token_files.read_documents(spark, str(tmp_path / "tokens")).collect()}
    start, tokenizer = 0, Tokenizer.from_file(file)
    for doc_id, text in sorted((r.doc_id, r.text) for r in odd.select("doc_id", "text").collect()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(_empty(docs), str(tmp_path / "none"), file)
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_ids_of_runs_equal_ids_of_whole_texts():
    """Made-up mixtures of letters, digits, marks, accents and special tokens, with and without spaces between."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    random, known, tokenizer = Random(5), token_files.run_ids(file), Tokenizer.from_file(file)
    parts = ["a", "s", "'", "'s", "'LL", "re", "d", "E", "É", "é", "×", "÷", "ß", "Σ", "字", "1", "5", "²", "$$", "&", "|", "<|", "|>", "<", "=", "-", "…",
             " ", "\n", "\u0301", "\u0338", "<|endoftext|>", "<|startoftext|>"]
    texts = ["".join(random.choices(parts, k=random.randrange(14))) for _ in range(5_000)]
    for k in range(0, len(texts), 100):
        ids, sizes = token_files.encoded(pa.array(texts[k:k + 100]), known, 1)
        want = [x.ids + [1] for x in tokenizer.encode_batch(texts[k:k + 100], add_special_tokens=False)]
        assert ids.tolist() == [i for x in want for i in x] and sizes.tolist() == [len(x) for x in want]


def test_exact_copies_keep_the_largest_id(docs, texts):
    groups = {t: [k for k, u in enumerate(texts) if (u or "") == t] for t in {u or "" for u in texts}}
    want = {(k, max(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}
    assert {tuple(r) for r in exact_copies.exact_copies(docs).collect()} == want
    assert exact_copies.exact_copies(_empty(docs)).count() == 0


@pytest.mark.parametrize("crowded", [0, 5_000])
def test_repeated_strings_are_removed(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    raw, length = [(t or "").encode() for t in texts], repeated_passages.LENGTH
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    want = {}
    for k, b in enumerate(raw):
        gone = {j for i in range(len(b) - length + 1) if seen[b[i:i + length]] > 1 for j in range(i, i + length)}
        if gone:
            want[k] = (len(gone), sum(j - 1 not in gone for j in gone), bytes(x for j, x in enumerate(b) if j not in gone))
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.without_repeats(docs).collect()}
    assert got == want
    assert repeated_passages.without_repeats(_empty(docs)).count() == 0


def test_shingles_of_long_batches_take_little_memory():
    """Two million bytes of made-up text in one batch are worked on part by part."""
    random = Random(1)
    texts = [" ".join(str(random.randrange(10 ** 6)) for _ in range(700)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    keys = jaccard_join._lookup_keys(5, 80, 12, np.zeros(1 << jaccard_join.COUNTER_BITS, np.uint8))
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in keys([batch])) > len(texts)
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()


def test_common_phrases_are_not_compared(spark, monkeypatch):
    """Made-up texts that share a phrase too short to be removed leave nothing to look at after the first step."""
    sizes, written = {}, repeated_passages.written

    def counted(frame, job):
        table = written(frame, job)
        sizes[job] = table.count()
        return table

    monkeypatch.setattr(repeated_passages, "written", counted)
    phrase = _prose(21, 14)[:110]
    texts = [(k, f"{_prose(30 + k, 40)} {phrase} {_prose(60 + k, 40)}") for k in range(20)]
    assert repeated_passages.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).count() == 0
    assert sizes["passages-places"] == 0


def test_rows_that_repeat_an_id_lose_their_own_passages(spark):
    passage, other = _prose(11, 40), _prose(12, 50)
    texts = [f"{passage} end", f"a longer start {passage}", _prose(13, 30), other, other]
    docs = spark.createDataFrame([(1, t) for t in texts] + [(None, f"{passage}!")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in repeated_passages.without_repeats(docs).collect())
    assert got == [(0, "!"), (1, ""), (1, ""), (1, " end"), (1, "a longer start ")]


@pytest.mark.parametrize("words,percent", [(4, 85), (1, 60)])
def test_similar_documents_are_linked(docs, texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked_documents(docs, words, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_components_of_chains_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{k: 0 for k in range(1, 41)}, 95: 90, 100: 90}


def test_benchmark_phrases_and_proximity(spark, docs):
    passage = _prose(2, 60).split()
    items = spark.createDataFrame([("7", " ".join(passage[5:20])), ("8", "one"), ("9", None), ("10", "a, B. c")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in phrase_index.benchmark_overlap(docs, items).collect()}
    assert got[4] == (120, 15, ["7"], True) and got[5] == (110, 15, ["7"], True)
    assert got[9] == (1, 1, ["8"], True) and got[11] == (7, 3, ["10"], True)
    assert got[6] == got[7] == (0, 0, [], False) and got[0][1:] == (0, [], False)
    wanted = phrase_index.phrases(spark.createDataFrame([("1", "f c")], "item_id string, text string")).withColumn("phrase", F.lit(5).cast("long"))
    near = phrase_index.proximity_matches(docs, wanted, 4).collect()
    assert {(r.doc_id, r.start) for r in near} == {(11, 2), (12, 2)}


def test_mix_meets_its_targets_and_repeats(spark):
    random = Random(3)
    rows = [(k, "ab"[k % 7 == 0] if k % 3 else None, random.randrange(0, 400)) for k in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    total = {s: sum(n for _, t, n in rows if t == s) for s in ("a", "b", None)}
    targets = spark.createDataFrame([("a", total["a"] * 0.7), ("b", total["b"] * 2.0), (None, total[None] * 1.3)], "source string, target double")
    mix = source_mix.mixed_copies(docs, targets)
    got = sorted(map(tuple, mix.select("doc_id", "source", "size", "copies").collect()), key=lambda r: r[0])
    assert got == sorted(map(tuple, source_mix.mixed_copies(docs.repartition(5), targets).select("doc_id", "source", "size", "copies").collect()),
                         key=lambda r: r[0])
    assert len(got) == 3_000 and all(0 <= r[3] <= 2 for r in got)
    for source, share in (("a", 0.7), ("b", 2.0), (None, 1.3)):
        taken = sum(r[2] * r[3] for r in got if r[1] == source)
        assert abs(taken - share * total[source]) < 0.01 * total[source]


def test_targets_share_what_capped_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.weighted_targets(sources).collect()}
    assert got == pytest.approx({"a": 20, "b": 295 * 2 / 3 if 295 * 2 / 3 < 200 else 200, None: 315 - 20 - min(200, 295 * 2 / 3)})


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://a.example.org/es/1", "http://EXAMPLE.org/en/12?q", "http://x.fr/de/", None, "no url", "https://b.com/de/x#/fr/", "http://badexample.org/es/",
            "http://b.com", "ftp://org/x", "http://c.com/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.REPORT_RULES, "verdict string, rule string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.org", "example.org/es/", "block"), 1: ("example.org", "example.org/en/1", "block"), 2: ("x.fr", None, "allow"),
                   3: ("", None, "allow"), 4: ("", None, "allow"), 5: ("b.com", "com/de/", "block"), 6: ("badexample.org", "org/", "allow"),
                   7: ("b.com", None, "allow"), 8: ("org", "org/", "allow"), 9: ("c.com", "com/fr/", "allow")}


def test_additive_model_learns_an_interaction():
    random = np.random.default_rng(1)
    inputs = random.random((4_000, 3))
    labels = ((inputs[:, 0] > 0.5) ^ (inputs[:, 1] > 0.5)).astype(int)
    model = additive_model.fit(inputs[:3_000], labels[:3_000])
    assert ((model.scores(inputs[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.95
    assert additive_model.fit(inputs[:0], labels[:0]).scores(inputs).std() == 0


def test_toxic_clauses_weigh_by_context(spark, docs):
    """Invented insults: some plain, some negated or reported."""
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = clause_grammar.fit_toxicity(docs, labels)
    said = spark.createDataFrame([(1, "You idiot."), (2, "He said you are not an idiot."), (3, "A quiet day."), (4, None)], "doc_id long, text string")
    score = dict(clause_grammar.toxicity_scores(said, model).collect())
    assert score[1] > 0.5 and score[1] > score[2] > score[3] == score[4] and score[3] < 0.5
    assert {r.doc_id for r in clause_grammar.without_toxic(said, model).collect()} >= {3, 4}


#: Well-known notices, some in wordings that the classifier isn't trained on, and text that is no notice.
LICENCE_TEXTS = {
    "MIT": ["Some text.\nReleased under the MIT License.", "The code is available under the MIT licence.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
            "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software "
            "is\nfurnished to do so, subject to the following conditions:",
            "quiet mills turn wheels " * 2_000 + "Released under the MIT License. " + "nobody counted them " * 2_000,
            "der Fluss | und die Mühle\nReleased under the MIT License."],
    "GPL": ["SPDX-License-Identifier: GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 3."],
    "LGPL": ["This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
             "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."],
    "AGPL": ["This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public "
             "License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."],
    "CC BY-ND": ["This photo is licensed under CC BY-ND 4.0"],
    "CC BY-NC-SA": ["Content is shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence."],
    "ISC": ["Published under the ISC licence.",
            "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted"],
    "EPL": ["You can copy this under the Eclipse Public License v2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved."],
    None: ["She renewed her driving licence.", "Distributed under the Acme Source License.", "He got a license to fish at the MIT pond.",
           "Driving licence offices are open to the general public.", "", None],
}


@pytest.fixture(scope="module")
def licence_model(docs):
    return licences.fit_licences(docs)


def test_licence_notices_are_named(spark, licence_model):
    rows = [(text, family) for family, texts in LICENCE_TEXTS.items() for text in texts]
    docs = spark.createDataFrame([(k, text, "x", "y") for k, (text, _) in enumerate(rows)], "doc_id long, text string, family string, words string")
    found = licences.licence_notices(docs, licence_model).collect()
    named = {k: {r.family for r in found if r.doc_id == k} for k in range(len(rows))}
    assert named == {k: {family} - {None} for k, (_, family) in enumerate(rows)}


def test_licences_of_repeated_rows_and_empty_tables(spark, docs, licence_model):
    twice = spark.createDataFrame([(1, "All rights reserved.")] * 2, "doc_id long, text string")
    assert [(r.doc_id, r.family) for r in licences.licence_notices(twice, licence_model).collect()] == [(1, "proprietary")] * 2
    assert licences.licence_notices(_empty(docs), licence_model).count() == 0
    assert licences.licence_notices(twice, licences.fit_licences(_empty(docs))).count() == 2


def test_toxic_documents_outside_the_fitted_folds_are_found(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    scored = clause_grammar.toxicity_report(spark, tables).where("held_out").join(labels, "doc_id")
    found = Counter((r.toxic, r.predicted) for r in scored.collect())
    assert found[1, 1] >= 0.9 * (found[1, 0] + found[1, 1]) and found[0, 1] <= 3


def test_toxicity_of_odd_rows(spark, docs):
    """Invented insults in an empty table, repeated rows, rows with equal text, and a text of a million words."""
    model = clause_grammar.fit_toxicity(_empty(docs), spark.createDataFrame([], "doc_id long, toxic int"))
    assert clause_grammar.toxicity_scores(_empty(docs), model).count() == 0
    rows = [(1, "You idiot."), (1, "You idiot."), (2, "You idiot."), (3, "quiet mills " * 500_000 + "you idiot"), (4, "quiet mills " * 500_000)]
    scores = clause_grammar.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert len(scores) == 5 and len({r.score for r in scores if r.doc_id < 3}) == 1
    assert {r.doc_id for r in scores if r.score >= clause_grammar.THRESHOLD} == {1, 2, 3}


def _overlap(text: str | None, items: dict[str, str | None]) -> tuple[int, int, list[str]]:
    """Words, words inside phrases of items, and those items, by trying every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, own in ((k, split(t)) for k, t in items.items()):
        length = min(phrase_index.PHRASE_WORDS, len(own))
        for start in range(len(own) - length + 1 if own else 0):
            for at in range(len(words) - length + 1):
                if words[at:at + length] == own[start:start + length]:
                    hit.update(range(at, at + length))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_overlap_with_short_items(spark, docs, texts, monkeypatch):
    """Items of one, three and many words, an equal one, and ones without words."""
    items = {"long": _prose(2, 60), "again": _prose(2, 60), "near": _prose(1, 20), "one": "one", "three": "C d, E", "none": None, "blank": " - "}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in phrase_index.benchmark_overlap(docs, benchmark).collect()}
    assert found == {k: _overlap(text, items) for k, text in enumerate(texts)}
    assert phrase_index.benchmark_overlap(_empty(docs), benchmark).count() == 0
    assert phrase_index.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0 or contaminated").count() == 0

    # A one-word item adds postings of its own word only.
    listed, postings = [], phrase_index.postings
    monkeypatch.setattr(phrase_index, "postings", lambda *given: listed.append(postings(*given)) or listed[-1])
    phrase_index.benchmark_overlap(docs, benchmark.where("item_id in ('long', 'one')"))
    phrase_index.benchmark_overlap(docs, benchmark.where("item_id = 'long'"))
    sizes = [p.count() for p in listed]
    assert len(sizes) == 3 and sizes[0] == sizes[2] and sizes[1] == sum((t or "").split().count("one") for t in texts)


def test_source_mix_of_whole_texts(spark, docs, texts):
    """Words taken come near each source's target; null texts, other columns and an empty table are no trouble."""
    rows = source_mix.source_mix(docs).collect()
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == size and all(0 <= r.copies <= source_mix.CAP for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(size[r.doc_id] for r in own)}
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert source_mix.source_mix(_empty(docs)).count() == 0


def test_targets_missed_by_the_mix_are_an_error(spark, monkeypatch):
    sizes = spark.createDataFrame([("a", 5, 10), ("a", 90, 3)], "key string, size long, n long")
    targets = spark.createDataFrame([("a", 40.0)], "key string, target double")
    monkeypatch.setattr(source_mix, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError):
        source_mix.balanced_tilts(sizes, targets)
