"""Helpers of the tests: the data folder, DuckDB views, row comparison and invented crawls."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

TABLES = ("tweets", "retweet_labels", "tag_vectors", "tag_aliases")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, con, sql, tol=1e-6):
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_sql(con, sql), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)


_DEFAULT_CRAWL = {
    "username": "u1", "followers": 10, "friends": 5, "favorites": 0, "entities": "null;",
    "sentiment": "1 -1", "mentions": "null;", "hashtags": "null;", "urls": "null;", "split": "train",
}


def crawls(spark, rows):
    """A raw crawl table from a few hand-written rows.

    Each row is a dict holding at least ``tweet_id`` and ``created_at``
    (a ``datetime``); other columns default to plain values and
    ``crawled_at`` to one hour after creation.
    """
    from datetime import timedelta

    from echoframe.sources.tweets import TWEET_COLUMNS, TWEET_SCHEMA

    full = []
    for row in rows:
        r = dict(_DEFAULT_CRAWL, **row)
        r.setdefault("crawled_at", r["created_at"] + timedelta(hours=1))
        full.append(tuple(r[c] for c in TWEET_COLUMNS))
    return spark.createDataFrame(full, TWEET_SCHEMA)
