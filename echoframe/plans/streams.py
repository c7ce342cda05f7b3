"""Streaming jobs over the crawl table, run until the available input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echoframe.operators.crawl_merge import CrawlTable, STATE_COLUMNS
from echoframe.session import work_dir
from echoframe.streaming.crawl_stream import (
    crawl_stream, run_daily_hashtag_counts, run_hourly_volume, run_latest_crawls)


def _tweets_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_stream(spark, f"{tables_dir}/tweets.parquet")


def stream_latest_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state post table kept from the crawl stream, latest crawl winning."""
    root = work_dir(spark, "stream-latest")
    table = run_latest_crawls(_tweets_stream(spark, tables_dir), CrawlTable(spark, f"{root}/table"),
                              f"{root}/_checkpoint")
    return table.current().select("tweet_id", *STATE_COLUMNS, "crawled_at", "crawl_count")


STREAM_LATEST_TWEETS_SQL = """
SELECT tweet_id, username, created_at, followers, friends, favorites, entities, sentiment, mentions,
  hashtags, urls, split, crawled_at, crawl_count
FROM (SELECT *, count(DISTINCT crawled_at) OVER (PARTITION BY tweet_id) AS crawl_count,
        row_number() OVER (PARTITION BY tweet_id ORDER BY crawled_at DESC) AS rn
      FROM tweets)
WHERE rn = 1"""


def stream_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and crawl rows per UTC creation hour, from the crawl stream."""
    return run_hourly_volume(_tweets_stream(spark, tables_dir), work_dir(spark, "stream-hourly"))


STREAM_HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, count(DISTINCT tweet_id) AS posts, count(*) AS crawl_rows
FROM tweets GROUP BY 1"""


def stream_daily_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day hashtag word counts from the crawl stream, each post counted once."""
    return run_daily_hashtag_counts(_tweets_stream(spark, tables_dir), work_dir(spark, "stream-daily-tags"))


STREAM_DAILY_HASHTAG_COUNTS_SQL = """
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY crawled_at DESC) = 1)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, token, count(*) AS c
FROM (SELECT created_at, unnest(CASE WHEN hashtags IS NULL OR hashtags IN ('', 'null;') THEN []::VARCHAR[]
        ELSE regexp_extract_all(lower(hashtags), '[\\p{L}\\p{N}_]{2,}') END) AS token FROM posts)
GROUP BY 1, 2"""
