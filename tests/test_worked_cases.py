"""Hand-worked cases on a few invented posts.

The DuckDB reference SQL is written by us too, so these small cases, whose
expected values were worked out by hand from the feature definitions, are
what catches a misreading shared by both.
"""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest

from table_checks import crawls
from echoframe.sources.tweets import latest_crawl


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def by_id(df, *cols):
    return {r["tweet_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_latest_crawl_wins(spark):
    rows = crawls(spark, [
        {"tweet_id": 1, "created_at": utc(2020, 3, 1, 10), "crawled_at": utc(2020, 3, 1, 11), "favorites": 1},
        {"tweet_id": 1, "created_at": utc(2020, 3, 1, 10), "crawled_at": utc(2020, 3, 9, 11), "favorites": 7},
        {"tweet_id": 1, "created_at": utc(2020, 3, 1, 10), "crawled_at": utc(2020, 3, 9, 11), "favorites": 7},
        {"tweet_id": 2, "created_at": utc(2020, 3, 2, 10)},
    ])
    got = by_id(latest_crawl(rows), "favorites")
    assert got == {1: (7,), 2: (0,)}
