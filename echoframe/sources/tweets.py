"""Reading post crawls and their labels.

A crawler may fetch the same post several times; every analysis works on
*posts*, one row per ``tweet_id``, taken from the crawl with the greatest
``crawled_at`` (crawls tied there are identical copies).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the raw crawl table; reading never infers types.
TWEET_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("followers", T.LongType()),
    T.StructField("friends", T.LongType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("entities", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("mentions", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("retweets", T.LongType()),
])

TAG_VECTOR_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

TAG_ALIAS_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

TWEET_COLUMNS = [f.name for f in TWEET_SCHEMA.fields]

#: Crawls that one task compares, some 50 MB.
TASK_ROWS = 500_000


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Raw crawl rows from a Parquet dataset, with the declared schema."""
    return spark.read.schema(TWEET_SCHEMA).parquet(path)


# Text crawl files: one crawl per line, fields in TWEET_COLUMNS order,
# tab-separated, no header and no quoting; times as UTC text with fractional
# seconds.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_tweet_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw crawl rows from tab-separated text files, with the declared schema.

    Quoting is off (a quote character is data), and an empty field reads as
    NULL, which every job treats like the ``null;`` marker. Lines that do not
    parse are kept with NULL fields in PERMISSIVE mode, so validation can
    quarantine them instead of failing the whole read.
    """
    return (spark.read.schema(TWEET_SCHEMA)
            .options(sep="\t", quote="\u0000", escape="\u0000", header="false", mode="PERMISSIVE",
                     timestampFormat=TEXT_TIMESTAMP_FORMAT, multiLine="false")
            .csv(path))


def write_tweet_text(crawls: DataFrame, path: str) -> None:
    """Write crawl rows as tab-separated text in the layout ``read_tweet_text`` reads.

    Empty strings and NULLs are both written as an empty field.
    """
    (crawls.select(*TWEET_COLUMNS).write.mode("overwrite")
     .options(sep="\t", quote="\u0000", escape="\u0000", header="false", emptyValue="", nullValue="",
              timestampFormat=TEXT_TIMESTAMP_FORMAT)
     .csv(path))


def latest_crawl(crawls: DataFrame, key: str = "tweet_id",
                 order: str = "crawled_at") -> DataFrame:
    """One row per ``key``: the crawl with the greatest ``order`` value.

    A ``row_number() = 1`` filter lets Spark insert a partial per-key limit
    before the exchange, so repeated crawls are dropped map-side and only
    one shuffle by ``key`` remains.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (crawls.withColumn("_crawl_rank", F.row_number().over(newest_first))
            .where(F.col("_crawl_rank") == 1)
            .drop("_crawl_rank"))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt out by ``key`` to as many tasks as keep each small, where the session's number of tasks is too low.

    ``rows`` are read from files that know their number of rows.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    return rows.repartition(tasks, key) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows


def load_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts (latest crawl per tweet_id) of the ``tweets`` table."""
    return latest_crawl(spread(read_tweets(spark, table_path(tables_dir, "tweets")), "tweet_id"))


def load_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``retweet_labels``: one retweet count per training post."""
    return spark.read.schema(LABEL_SCHEMA).parquet(table_path(tables_dir, "retweet_labels"))


def load_tag_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pretrained word vectors of hashtag words (a fixed-size table)."""
    return spark.read.schema(TAG_VECTOR_SCHEMA).parquet(table_path(tables_dir, "tag_vectors"))


def load_tag_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-hashtag-string aliases and their canonical spelling."""
    return spark.read.schema(TAG_ALIAS_SCHEMA).parquet(table_path(tables_dir, "tag_aliases"))


def labelled_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Train posts with ``label`` = retweets as a double."""
    return (posts.where(F.col("split") == "train")
            .join(labels, "tweet_id", "inner")
            .withColumn("label", F.col("retweets").cast("double")))
