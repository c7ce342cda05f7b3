"""Approximate statistics: distinct users, top hashtag strings, favorites quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions import calendar
from echoframe.functions.fields import is_empty_list
from echoframe.sources.tweets import load_posts

# HyperLogLog++ relative standard deviation: 0.5%, so a 5% error is ten sigma.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
TOP_HASHTAGS = 100


def daily_distinct_users(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(date, users_approx): HyperLogLog++ estimate of distinct posting users per day.

    The sketches merge partially, so a day's state is a fixed-size register
    array however many posts it has.
    """
    return (posts.groupBy(calendar.date().alias("date"))
            .agg(F.approx_count_distinct("username", rsd).cast("bigint").alias("users_approx")))


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct posting users per UTC day."""
    return daily_distinct_users(load_posts(spark, tables_dir))


def top_hashtag_strings(posts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """(hashtags, posts_approx): the ``k`` most frequent whole hashtag strings.

    Counts are partial aggregates per string, exact, so they lie within any
    error bound; the top ``k`` is taken per partition and merged once.
    Empty markers are left out.
    """
    counts = (posts.where(~is_empty_list("hashtags"))
              .groupBy("hashtags").agg(F.count(F.lit(1)).alias("posts_approx")))
    return counts.orderBy(F.col("posts_approx").desc(), F.col("hashtags")).limit(k)


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent whole hashtag strings and their post counts."""
    return top_hashtag_strings(load_posts(spark, tables_dir))


def favorites_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(split, q50, q90, q99) of favorites from a mergeable quantile sketch."""
    q = F.percentile_approx("favorites", [0.5, 0.9, 0.99], accuracy)
    return (posts.groupBy("split").agg(q.alias("_q"))
            .select("split", *[F.col("_q")[i].cast("bigint").alias(name)
                               for i, name in enumerate(("q50", "q90", "q99"))]))


def approx_favorites_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of favorites per split."""
    return favorites_quantiles(load_posts(spark, tables_dir))
