"""Reading post crawls from tab-separated text files."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import urlparse

from pyspark.sql import functions as F

from table_checks import data_root
from echoframe.session import RUN_NAME, start_run
from echoframe.sources import tweets
from echoframe.sources.storage import condensed, written
from echoframe.sources.tweets import TWEET_COLUMNS, load_posts, read_tweet_text, read_tweets, table_path, write_tweet_text


def _blank_as_null(df):
    return df.select(*[F.when(F.col(c).cast("string") == "", None).otherwise(F.col(c)).alias(c)
                       for c in TWEET_COLUMNS])


def test_text_crawls_round_trip(spark):
    crawls = read_tweets(spark, table_path(os.path.join(data_root(), "sf0.001"), "tweets"))
    folder = os.path.join(tempfile.mkdtemp(prefix="crawl-text-"), "tweets")
    write_tweet_text(crawls, folder)
    back = read_tweet_text(spark, folder)
    assert back.schema == crawls.schema
    want = _blank_as_null(crawls)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0
    assert want.exceptAll(back).count() == 0


def test_quotes_are_data(spark):
    folder = tempfile.mkdtemp(prefix="crawl-text-")
    # A made-up crawl line whose text fields hold literal quote characters.
    line = "\t".join(["7", "u", "2020-03-01 10:00:00.5", "1", "2", "3", 'say "hi":Hi:-1;', "1 -1",
                      "null;", '"quoted"', "null;", "train", "2020-03-01 11:00:00"])
    with open(os.path.join(folder, "part.tsv"), "w", encoding="utf-8") as out:
        out.write(line + "\n")
    row = read_tweet_text(spark, folder).first()
    assert row["tweet_id"] == 7 and row["hashtags"] == '"quoted"' and row["entities"] == 'say "hi":Hi:-1;'
    assert row["created_at"].microsecond == 500000


def test_only_the_result_of_a_condensed_job_stays(spark):
    steps = []

    def job():
        steps.append(written(spark.range(9), "step"))
        steps.append(condensed(spark, "inner", lambda: written(steps[0].where("id > 3"), "step")))
        return steps[1].where("id > 6")

    found = condensed(spark, "outer", job)
    assert sorted(r.id for r in found.collect()) == [7, 8]
    assert not any(os.path.exists(urlparse(f).path) for step in steps for f in step.inputFiles())
    assert condensed(spark, "nothing", lambda: spark.range(0)).count() == 0


def test_a_condensed_job_is_not_repeated_in_a_named_run(spark):
    runs = []

    def job():
        runs.append(1)
        return written(spark.range(3), "step")

    def both():
        start_run(spark, "condensed")
        return condensed(spark, "result", job).count() + written(spark.range(5), "step").count()

    try:
        assert both() == both() == 8 and len(runs) == 1
    finally:
        spark.conf.unset(RUN_NAME)


def test_posts_are_dealt_to_more_tasks_as_crawls_grow(spark, tables_dir, monkeypatch):
    before = load_posts(spark, tables_dir)
    crawls = read_tweets(spark, table_path(tables_dir, "tweets")).count()
    monkeypatch.setattr(tweets, "TASK_ROWS", crawls // 20)
    after = load_posts(spark, tables_dir)
    assert sorted(r.tweet_id for r in after.collect()) == sorted(r.tweet_id for r in before.collect())
    sizes = [r["count"] for r in after.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 20 and max(sizes) < crawls / 8
