"""Restart and replay behaviour of the crawl stream and the crawl table.

Crawl files land in a folder in two waves. The streaming counts, resumed
from their checkpoint after the second wave, must equal the batch result
over both waves: nothing lost, nothing counted twice. Merging crawl
batches in any order, and again, must give the same table.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from table_checks import assert_same_rows, data_root
from echoframe.plans import streams
from echoframe.session import RUN_NAME, start_run
from echoframe.sources.storage import written
from echoframe.sources.tweets import read_tweets
from echoframe.streaming.crawl_stream import (
    UpdateLog, crawl_stream, run_daily_hashtag_counts, run_hourly_volume)


@pytest.fixture(scope="module")
def waves():
    raw = pd.read_parquet(os.path.join(data_root(), "sf0.001", "tweets.parquet"))
    cut = raw["crawled_at"].quantile(0.6)
    return raw[raw["crawled_at"] <= cut], raw[raw["crawled_at"] > cut]


def _tweets_view(frames):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("tweets_df", pd.concat(frames))
    con.execute("CREATE VIEW tweets AS SELECT * FROM tweets_df")
    return con


def test_daily_counts_resume_without_loss_or_double_counting(spark, waves):
    first, second = waves
    source = tempfile.mkdtemp(prefix="crawls-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    first.to_parquet(os.path.join(source, "wave-1.parquet"), index=False)

    after_first = run_daily_hashtag_counts(crawl_stream(spark, source), state)
    assert_same_rows(after_first, _tweets_view([first]), streams.STREAM_DAILY_HASHTAG_COUNTS_SQL)

    # The second wave repeats some rows of the first (re-crawls and copies).
    second.to_parquet(os.path.join(source, "wave-2.parquet"), index=False)
    first.head(50).to_parquet(os.path.join(source, "wave-2-repeats.parquet"), index=False)
    after_second = run_daily_hashtag_counts(crawl_stream(spark, source), state)
    assert_same_rows(after_second, _tweets_view([first, second]), streams.STREAM_DAILY_HASHTAG_COUNTS_SQL)

    # A restart with no new input changes nothing.
    again = run_daily_hashtag_counts(crawl_stream(spark, source), state)
    assert_same_rows(again, _tweets_view([first, second]), streams.STREAM_DAILY_HASHTAG_COUNTS_SQL)


def test_hourly_volume_counts_repeated_rows_as_crawls_only(spark, waves):
    first, second = waves
    source = tempfile.mkdtemp(prefix="crawls-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    first.to_parquet(os.path.join(source, "wave-1.parquet"), index=False)
    run_hourly_volume(crawl_stream(spark, source), state)
    second.to_parquet(os.path.join(source, "wave-2.parquet"), index=False)
    got = run_hourly_volume(crawl_stream(spark, source), state)
    assert_same_rows(got, _tweets_view([first, second]), streams.STREAM_HOURLY_VOLUME_SQL)


def test_posts_that_arrive_after_newer_ones_count(spark, waves):
    """The crawls in six files, newest posts first, read one file at a time."""
    raw = pd.concat(waves).sort_values("created_at", ascending=False)
    source, size = tempfile.mkdtemp(prefix="crawls-"), -(-len(raw) // 6)
    for k in range(6):
        path = os.path.join(source, f"part-{k}.parquet")
        raw.iloc[k * size:(k + 1) * size].to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + k, 1_600_000_000 + k))
    got = run_hourly_volume(crawl_stream(spark, source, max_files_per_trigger=1), tempfile.mkdtemp(prefix="stream-state-"))
    assert_same_rows(got, _tweets_view([raw]), streams.STREAM_HOURLY_VOLUME_SQL)


@pytest.mark.parametrize("job", [streams.stream_hourly_volume, streams.stream_daily_hashtag_counts, streams.stream_latest_tweets])
def test_a_folder_table_gives_the_rows_of_a_single_file(spark, tables_dir, job):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.read.parquet(f"{tables_dir}/tweets.parquet").repartition(3).write.parquet(f"{folder}/tweets.parquet")
    assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, tables_dir).collect()))


def test_update_log_snapshot_keeps_latest_values(spark):
    log = UpdateLog(spark, tempfile.mkdtemp(prefix="update-log-"), ["k"], compact_after=2)
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, c bigint"), 0)
    assert log.compact() is None
    log.write(spark.createDataFrame([("a", 2)], "k string, c bigint"), 1)
    assert log.compact() == 1
    log.write(spark.createDataFrame([("b", 5), ("c", 1)], "k string, c bigint"), 2)
    want = {"a": 2, "b": 5, "c": 1}
    assert {r["k"]: r["c"] for r in log.current().collect()} == want
    assert log.compact(force=True) == 2
    assert {r["k"]: r["c"] for r in log.current().collect()} == want


def test_latest_crawl_counts_in_any_order_of_arrival(spark, odd_dir):
    """Crawls of one post with other hashtags, latest first, read one file at a time."""
    raw = pd.read_parquet(os.path.join(odd_dir, "tweets.parquet")).sort_values("crawled_at", ascending=False)
    source, size = tempfile.mkdtemp(prefix="crawls-"), -(-len(raw) // 3)
    for k in range(3):
        path = os.path.join(source, f"part-{k}.parquet")
        raw.iloc[k * size:(k + 1) * size].to_parquet(path, index=False)
        os.utime(path, (1_600_000_000 + k, 1_600_000_000 + k))
    got = run_daily_hashtag_counts(crawl_stream(spark, source, max_files_per_trigger=1), tempfile.mkdtemp(prefix="stream-state-"))
    assert_same_rows(got, _tweets_view([raw]), streams.STREAM_DAILY_HASHTAG_COUNTS_SQL)


def test_a_named_run_goes_on_where_it_stopped(spark, tables_dir):
    posts = read_tweets(spark, os.path.join(tables_dir, "tweets.parquet"))
    calls = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            calls.add(len(part))
            yield part

    def job(stop):
        first = written(posts.select("tweet_id").mapInPandas(counted, "tweet_id long"), "first")
        if stop:
            raise KeyboardInterrupt
        return written(first.distinct(), "second").count(), streams.stream_daily_hashtag_counts(spark, tables_dir).count()

    try:
        start_run(spark, "nightly")
        with pytest.raises(KeyboardInterrupt):
            job(stop=True)
        once = calls.value
        start_run(spark, "nightly")
        found = job(stop=False)
        start_run(spark, "nightly")
        assert job(stop=False) == found and calls.value == once == posts.count()
    finally:
        spark.conf.unset(RUN_NAME)
