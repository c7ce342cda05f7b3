"""From raw documents to packed training tokens.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on, with the columns of ``documents``; the last returns what was written. Stages
are written as Parquet and read again, so a stopped run loses one stage at most.
Every stage works on all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm import clause_grammar, jaccard_join, phrase_index, source_mix, token_files
from echoframe.llm.hash_filter import without_ids
from echoframe.llm.tables import condensed, table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the clause grammar finds toxic."""
    return clause_grammar.without_toxic(docs, clause_grammar.fit_toxicity(docs, table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar documents keep the one with the least id."""
    return without_ids(docs, condensed(spark, "pipeline-copies", lambda: (
        jaccard_join.linked_documents(docs).where("component_id < doc_id").select("doc_id"))))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with too much benchmark text."""
    return without_ids(docs, condensed(spark, "pipeline-benchmark", lambda: (
        phrase_index.benchmark_overlap(docs, table(spark, tables_dir, "benchmark")).where("contaminated").select("doc_id"))))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    copies = condensed(spark, "pipeline-mix", lambda: source_mix.source_mix(docs).where("copies > 0").select(
        "doc_id", F.explode(F.expr("sequence(1, copies)")).alias("_copy")))
    return docs.join(copies, "doc_id").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files, and list what they hold."""
    return token_files.token_file_report(spark, tables_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
