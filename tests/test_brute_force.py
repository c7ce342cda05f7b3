"""Jobs without reference SQL, checked against plain Python or NumPy versions.

The brute-force versions read the same Parquet tables with pandas, keep the
latest crawl per post and recompute the result row by row.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from table_checks import data_root
from echoframe.operators.ranking import dense_ranks
from echoframe.plans import  sketches, vectors


def word_tokens(text: str) -> list[str]:
    # Maximal runs of letters, digits or "_" of length two or more.
    return [t for t in re.findall(r"[^\W]+", text.lower()) if len(t) >= 2]


def is_empty_list(v) -> bool:
    return v is None or v == "" or v == "null;"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def posts_pd(tables):
    raw = pd.read_parquet(os.path.join(tables, "tweets.parquet"))
    raw = raw.sort_values(["tweet_id", "crawled_at"]).groupby("tweet_id").tail(1)
    return raw.set_index("tweet_id", drop=False)


def test_hashtag_embedding_matches_numpy(spark, tables, posts_pd):
    vecs = pd.read_parquet(os.path.join(tables, "tag_vectors.parquet"))
    table = {t: np.asarray(v, dtype=np.float64) for t, v in zip(vecs["token"], vecs["vector"])}
    docs = {tid: word_tokens(h) for tid, h in posts_pd["hashtags"].items() if not is_empty_list(h)}
    n_docs = len(docs)
    df = Counter(t for toks in docs.values() for t in set(toks))
    want = {}
    for tid in posts_pd.index:
        toks = docs.get(tid, [])
        tf = Counter(toks)
        num, den = np.zeros(64), 0.0
        for t, c in tf.items():
            if t in table:
                w = c * (math.log((1 + n_docs) / (1 + df[t])) + 1)
                num += w * table[t]
                den += w
        want[tid] = num / den if den else np.zeros(64)
    got = {r["tweet_id"]: np.asarray(r["embedding"]) for r in
           vectors.hashtag_embedding_features(spark, tables).collect()}
    assert set(got) == set(want)
    for tid, v in want.items():
        assert got[tid].shape == (64,)
        np.testing.assert_allclose(got[tid], v, atol=1e-5)


def _token_id(token: str, vocab: int) -> int:
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:15], 16) % (vocab - 1) + 1


def _sequence(text: str, vocab: int, length: int) -> list[int]:
    toks = [t for t in re.split(r"[\s!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+", text.lower()) if t]
    ids = [_token_id(t, vocab) for t in toks][-length:]
    return [0] * (length - len(ids)) + ids


def _hosts(urls) -> str:
    if is_empty_list(urls) or urls.startswith("null;"):
        return ""
    out = []
    for piece in urls.split(":-:"):
        if not piece.strip():
            continue
        m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", piece)
        out.append((m.group(1) if m else "").replace(".", "_"))
    return " ".join(out).lower()


def _annotations(entities) -> str:
    if is_empty_list(entities) or "null;" in entities:
        return ""
    pieces = [p for p in entities.split(";") if ":" in p]
    return " ".join(p.split(":")[1].replace("%28", "").replace("%29", "") for p in pieces).lower()


def test_approx_distinct_users_within_bound(spark, tables, posts_pd):
    exact = posts_pd.groupby(posts_pd["created_at"].dt.tz_convert("UTC").dt.date)["username"].nunique()
    got = {r["date"]: r["users_approx"] for r in sketches.approx_distinct_users_daily(spark, tables).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n), day


def test_approx_top_hashtags_within_bound(spark, tables, posts_pd):
    tags = posts_pd["hashtags"][~posts_pd["hashtags"].map(is_empty_list)]
    exact = tags.value_counts()
    n = len(tags)
    got = {r["hashtags"]: r["posts_approx"] for r in sketches.approx_top_hashtags(spark, tables).collect()}
    assert len(got) == min(100, len(exact))
    cutoff = exact.iloc[min(100, len(exact)) - 1]
    for tag, c in exact.items():
        if c > cutoff + 0.001 * n:
            assert tag in got
    for tag, c in got.items():
        assert abs(c - exact[tag]) <= 0.001 * n


def test_approx_quantiles_within_rank_error(spark, tables, posts_pd):
    got = {r["split"]: r for r in sketches.approx_favorites_quantiles(spark, tables).collect()}
    for split, part in posts_pd.groupby("split"):
        values = np.sort(part["favorites"].to_numpy())
        for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            v = got[split][name]
            lo = np.searchsorted(values, v, side="left") / len(values)
            hi = np.searchsorted(values, v, side="right") / len(values)
            assert lo - 0.01 <= q <= hi + 0.01, (split, name)


def test_dense_ranks_match_sorted_distinct(spark):
    words = ["b", "a", "B", "a", "é", "Z", "", "zz", "b"] * 30 + [f"w{i:03d}" for i in range(200)]
    df = spark.createDataFrame([(w,) for w in words], "v string").repartition(7)
    got = {r["v"]: r["rank"] for r in dense_ranks(df, "v", "rank").collect()}
    ordered = sorted(set(words), key=lambda s: s.encode("utf-8"))
    assert got == {w: i for i, w in enumerate(ordered)}
