"""Exact duplicates by progressive refinement.

Rows are compared by text length first, then by a hash of the first characters,
then by a hash of the whole text. Each step sees only rows that still share
their key with another row, so the content of most unique texts is never hashed.
The steps are pruned by fixed-size bit tables: no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.hash_filter import keep_possible
from echoframe.llm.tables import table, written

#: Characters hashed in the second step.
PREFIX_CHARS = 64


def _still_shared(rows: DataFrame, key: Column) -> DataFrame:
    """``rows`` without most of those whose ``key`` no other row has."""
    shared = rows.groupBy(key.alias("_key")).count().where("count > 1").select("_key")
    return keep_possible(rows, key, shared, "_key")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row whose text another row repeats: id, ``keep_id``, ``group_size``.

    Of equal texts the row with the largest id stays. Null texts equal empty
    ones. Rows with a text of their own are left out; an empty table gives none.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("body"))
    length = F.xxhash64(F.octet_length("body"))
    prefix = F.xxhash64(F.octet_length("body"), F.substring("body", 1, PREFIX_CHARS))
    candidates = _still_shared(_still_shared(rows, length), prefix)
    hashed = written(candidates.select("id", F.unhex(F.sha2("body", 256)).alias("digest")), "copies-hashed")
    groups = written(hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                     .where("group_size > 1"), "copies-groups")
    return hashed.join(groups, "digest").select(F.col("id").alias(id_column), "keep_id", "group_size")


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    docs = table(spark, tables_dir, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return (digests.join(exact_copies(docs), "doc_id", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256"))
