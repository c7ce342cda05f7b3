"""Crawl lines against the post table, on a few posts made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from echoframe.plans.crawl_lines import LINE_FIELDS, compared_posts

TIME = "2020-05-03 10:11:12.000000+00:00"


def line(tweet_id, favorites="5", hashtags="a", crawled=TIME, end=""):
    return "\t".join([str(tweet_id), "u", TIME, "1", "2", favorites, "", "1 -1", "null;", hashtags, "null;", crawled]) + end


def test_posts_are_compared_field_by_field(spark):
    later = TIME.replace("10:11", "10:12")
    lines = spark.createDataFrame(list(enumerate([
        line(1, end="\r"), line(2, "6", 'q"\\'), line(3, "n/a"), line(4)[:20], line(5),
        line(6, "7"), line(6, crawled=later), line(6, "8", crawled=later), line(7, crawled=TIME.replace("-05-", "-13-")),
        line(8, "9223372036854775808"), None])), "line_id long, line string")
    posts = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 6, 7, 8)], "tweet_id long").select(
        "tweet_id", F.lit("u").alias("username"), F.lit(TIME).cast("timestamp").alias("created_at"),
        F.lit(1).cast("long").alias("followers"), F.lit(2).cast("long").alias("friends"),
        F.lit(5).cast("long").alias("favorites"), F.lit(None).cast("string").alias("entities"),
        F.lit("1 -1").alias("sentiment"), F.lit("null;").alias("mentions"), F.lit("a").alias("hashtags"),
        F.lit("null;").alias("urls"),
        F.when(F.col("tweet_id") == 6, F.lit(later)).otherwise(F.lit(TIME)).cast("timestamp").alias("crawled_at"))
    assert set(LINE_FIELDS) == set(posts.columns)
    got = {r.tweet_id: (r.status, r.differs) for r in compared_posts(lines, posts).collect()}
    assert got == {1: ("same", []), 2: ("differs", ["favorites", "hashtags"]), 3: ("table_only", []),
                   4: ("table_only", []), 5: ("text_only", []), 6: ("same", []), 7: ("table_only", []),
                   8: ("table_only", [])}
