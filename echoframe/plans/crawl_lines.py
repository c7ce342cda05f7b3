"""Comparison of crawls delivered as text lines with the post table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoframe.sources.storage import written
from echoframe.sources.tweets import load_posts, table_path

log = logging.getLogger(__name__)

#: Fields of a line, in order.
LINE_FIELDS = ["tweet_id", "username", "created_at", "followers", "friends", "favorites", "entities", "sentiment",
               "mentions", "hashtags", "urls", "crawled_at"]
COUNTERS = ("tweet_id", "followers", "friends", "favorites")
TIMES = ("created_at", "crawled_at")
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\+00:00$"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, the typed fields of each line, and ``readable``.

    A line is readable if it has all fields, its counters are 64-bit integers and
    its times are valid. White space around it doesn't count; quotes and
    backslashes are ordinary characters.
    """
    text = F.regexp_replace(F.coalesce("line", F.lit("")), r"^(?U:\s)+|(?U:\s)+$", "")
    split = lines.select("line_id", F.split(text, "\t", -1).alias("fields"))

    def typed(name: str):
        value = F.get("fields", F.lit(LINE_FIELDS.index(name)))
        if name in COUNTERS:
            return F.when(value.rlike("^-?[0-9]+$"), value.try_cast("bigint"))
        return F.when(value.rlike(TIME_PATTERN), value.try_cast("timestamp")) if name in TIMES else value

    parsed = split.select("line_id", F.size("fields").alias("n_fields"), *[typed(f).alias(f) for f in LINE_FIELDS])
    complete = F.col("n_fields") == len(LINE_FIELDS)
    for name in COUNTERS + TIMES:
        complete &= F.col(name).isNotNull()
    return parsed.withColumn("readable", complete).drop("n_fields")


def compared_posts(lines: DataFrame, posts: DataFrame) -> DataFrame:
    """(tweet_id, status, differs): whether each post is the same in ``lines`` and ``posts``.

    ``status`` is same, differs, text_only or table_only; ``differs`` names the
    fields with other values. Of several lines of a post the last crawl counts,
    and of equal times the first line. NULL and empty text are equal.
    """
    parsed = written(parsed_lines(lines), "crawl-lines")
    log.info("unreadable lines: %d", parsed.where(~F.col("readable")).count())
    last_first = Window.partitionBy("tweet_id").orderBy(F.col("crawled_at").desc(), "line_id")
    delivered = (parsed.where("readable").withColumn("place", F.row_number().over(last_first)).where("place = 1")
                 .select("tweet_id", F.struct(*LINE_FIELDS[1:]).alias("text")))
    stored = posts.select("tweet_id", F.struct(*LINE_FIELDS[1:]).alias("row"))

    def other(name: str):
        text, row = F.col(f"text.{name}"), F.col(f"row.{name}")
        if name not in COUNTERS + TIMES:
            text, row = F.coalesce(text, F.lit("")), F.coalesce(row, F.lit(""))
        return F.when(~text.eqNullSafe(row), F.lit(name))

    both = F.col("text").isNotNull() & F.col("row").isNotNull()
    differs = F.when(both, F.array_compact(F.array(*[other(f) for f in LINE_FIELDS[1:]]))).otherwise(
        F.array().cast("array<string>"))
    status = (F.when(F.col("row").isNull(), "text_only").when(F.col("text").isNull(), "table_only")
              .when(F.size("differs") > 0, "differs").otherwise("same"))
    return (delivered.join(stored, "tweet_id", "full").withColumn("differs", differs)
            .select("tweet_id", status.alias("status"), "differs"))


def feature_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check post by post whether the delivered text lines hold what the post table does."""
    lines = spark.read.schema("line_id long, line string").parquet(table_path(tables_dir, "tweet_lines"))
    return compared_posts(lines, load_posts(spark, tables_dir))
