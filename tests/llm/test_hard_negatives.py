"""Mined negatives against a plain sort of all scores."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from echoframe.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _rows(seed, count):
    """Invented vectors around a few centres, with copies, ties, and rows that can't take part."""
    random = Random(seed)
    centres = [[random.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = []
    for k in range(count):
        centre = centres[k % 4]
        vector = [float(np.float32(x + random.gauss(0, 0.08))) for x in centre]
        if k % 11 == 0:
            vector = [float(np.float32(x)) for x in centre]
        rows.append((k, (k + k // 7) % 3, vector, "x"))
    return rows + [(900, None, rows[0][2], "x"), (901, 1, None, "x"), (902, 1, [0.1, None], "x"), (910, 0, [], "x"),
                   (903, 1, [math.nan] * 6, "x"), (904, 1, [math.inf] * 6, "x"), (905, 2, [0.5, 0.5], "x"),
                   (None, 2, [0.5] * 6, "x"), (906, 9, [-0.1] * 6, "x")]


def expected(rows, every, k=5, share=80):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in (r for r in whole if r[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:k]:
            inside = [(n, m) for n, m, other in scored if other != label and share * -p <= 100 * -n <= 100 * -p][:k]
            found += [(i, j, rank, m, -p, -n) for rank, (n, m) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 7])
def test_equal_to_a_sort_of_all_scores(spark, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORES", 200)
    rows = _rows(3, 400)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, block=block)
    wanted = expected(rows, 10)
    assert len(wanted) > 300
    assert sorted(map(tuple, found.collect())) == wanted


def test_no_rows_or_no_anchors(spark):
    vectors = spark.createDataFrame(_rows(1, 20), SCHEMA)
    assert hard_negatives.hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.lit(False)).count() == 0


def test_repeated_ids_are_no_positives_of_each_other(spark):
    vectors = spark.createDataFrame([(1, 0, [1.0], ""), (1, 0, [1.0], ""), (2, 0, [1.0], ""), (3, 1, [0.9], "")], SCHEMA)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") == 1).collect()
    assert [(r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 2, 1, 3)] * 2


def test_products_are_exact():
    for scale in (1, 1 << 22, 1 << 28):
        left = np.array([[3.0, -5.0], [7.0, 0.0]]) * scale
        assert hard_negatives.products(left, left).tolist() == [[34 * scale ** 2, 21 * scale ** 2],
                                                                 [21 * scale ** 2, 49 * scale ** 2]]
    with pytest.raises(OverflowError):
        hard_negatives.products(left * (1 << 10), left)
