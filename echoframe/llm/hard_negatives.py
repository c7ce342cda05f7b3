"""Hard negatives for contrastive training: rows of other labels, nearly as close to an anchor as its positives.

A positive with score p asks for the best negatives from a share of p up to p.
These windows overlap. The positives' scores cut the scale into disjoint slots,
and of each slot only the ``k`` best negatives can matter. Every task keeps
those for the rows it scores, and Spark merges them. The best negatives up to
p are then found in the slot below p and the slots under it, in that order.

Anchors are taken in blocks of bounded size. Each block is sent to all tasks,
which score it against all rows as products of matrices, so no vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoframe.llm.tables import written

#: Anchors scored at a time.
BLOCK = 8192
#: Scores held at a time in a task.
SCORES = 1 << 22
#: Components are compared as whole steps of one over this.
STEPS = 256

_FOUND_SCHEMA = "anchor long, anchor_id long, slot int, vec_id long, score long"
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Leaders:
    """The ``k`` entries with the highest scores in each group, ties by smaller id."""

    def __init__(self, groups: int, k: int):
        self._k = k
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        # Score and id of the last of k leaders, which a new entry must beat.
        self._last_score, self._last_id = np.full(groups, _LEAST), np.full(groups, _MOST)

    def offer(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        last = self._last_score[group]
        good = np.flatnonzero((score > last) | (score == last) & (ids < self._last_id[group]))
        if not len(good):
            return
        group, score, ids = (np.concatenate((old, new[good])) for old, new in
                             ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        order = order[rank < self._k]
        self.group, self.score, self.id = group[rank < self._k], score[order], ids[order]
        full = rank[rank < self._k] == self._k - 1
        self._last_score[self.group[full]], self._last_id[self.group[full]] = self.score[full], self.id[full]


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """The vectors in whole steps, as rows of ``width`` numbers (the longest vector's by default), filled up with 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = max(sizes, default=0) if width is None else width
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(steps)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[place < width], place[place < width]] = steps[place < width]
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers; an error if one doesn't fit 64 bits."""
    # No sum on the way is larger than the product of two lengths.
    bound = np.prod([np.sqrt((m * m).sum(axis=1).max(initial=0)) for m in (left, right)]) * 1.001
    if bound < 1 << 53:
        kind = np.float32 if bound < 1 << 24 else np.float64
        return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (left, right)]
    return (whole[0] @ whole[1].T).astype(np.int64)


def _usable(vectors: DataFrame, id_column: str, label: str, vector: str) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite))


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written, with ``anchor``, a number from 0 without gaps."""
    rows = written(rows.withColumn("part", F.spark_partition_id())
                   .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), name)
    before = (rows.groupBy("part").agg(F.count("*").alias("n"))
              .select("part", F.expr("sum(n) over (order by part) - n").alias("before")))
    # One row for each task that wrote.
    return (rows.join(F.broadcast(before), "part").withColumn("anchor", F.col("before") + F.col("place"))
            .drop("part", "place", "before"))


def _scored(rows: DataFrame, anchors: pa.Table, groups: int, k: int, candidates) -> DataFrame:
    """The leaders among ``candidates(scores, anchor labels, row ids, row labels)``, kept by each task for its rows.

    ``candidates`` gives the places of scores and the slot of each.
    """
    sent = rows.sparkSession.sparkContext.broadcast((
        anchors["anchor"].to_numpy(), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(),
        matrix(anchors["vector"].combine_chunks())))

    def leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, anchor_ids, labels, points = sent.value
        best, step = Leaders(len(numbers) * groups, k), max(1, SCORES // max(1, len(numbers)))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                ids, row_labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                scores = products(points, matrix(batch.column("vector"), points.shape[1]))
                anchor, row, slot = candidates(scores, anchor_ids, labels, ids, row_labels)
                best.offer(anchor * groups + slot, scores[anchor, row], ids[row])
        anchor = best.group // groups
        yield pa.RecordBatch.from_pydict({
            "anchor": numbers[anchor], "anchor_id": anchor_ids[anchor],
            "slot": (best.group % groups).astype(np.int32), "vec_id": best.id, "score": best.score})

    merged = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(leaders, _FOUND_SCHEMA).withColumn("place", F.row_number().over(merged))
            .where(F.col("place") <= k))


def _positives(rows: DataFrame, anchors: pa.Table, k: int) -> DataFrame:
    def same_label(scores, anchor_ids, labels, ids, row_labels):
        anchor, row = np.nonzero((labels[:, None] == row_labels) & (anchor_ids[:, None] != ids))
        return anchor, row, 0

    return _scored(rows, anchors, 1, k, same_label)


def _slot_leaders(rows: DataFrame, anchors: pa.Table, positives: pa.Table, k: int, share: int) -> DataFrame:
    """The ``k`` best negatives in each slot between the scores of an anchor's positives."""
    n, first = anchors.num_rows, anchors["anchor"].to_numpy().min()
    of, place = positives["anchor"].to_numpy() - first, positives["place"].to_numpy() - 1
    score = positives["score"].to_numpy()
    slots = int(place.max(initial=0)) + 1
    # Upper limits from high to low. A score below 0 has an empty window, as a share of it is above it.
    limits = np.full((n, slots), _LEAST)
    limits[of[score >= 0], place[score >= 0]] = score[score >= 0]
    lowest = np.where(limits >= 0, limits, _MOST).min(axis=1)
    lowest = np.where(lowest == _MOST, _MOST, lowest // 100 * share + -(-(lowest % 100) * share // 100))

    def between(scores, anchor_ids, labels, ids, row_labels):
        anchor, row = np.nonzero((scores >= lowest[:, None]) & (scores <= limits[:, :1])
                                 & (labels[:, None] != row_labels))
        # The slot below the lowest limit that is not exceeded.
        return anchor, row, (limits[anchor] >= scores[anchor, row][:, None]).sum(axis=1) - 1

    return _scored(rows, anchors, slots, k, between)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                   id_column: str = "vec_id", label: str = "label", vector: str = "embedding",
                   block: int = BLOCK) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` from ``share`` % of its score up to it.

    Scores are inner products of the components in steps of 1/256, rounded
    down; ties go to the smaller id. Positives are other rows of the anchor's
    label, negatives rows of other labels. ``is_anchor`` is a condition on the
    column ``vec_id``.

    Rows with a null id, label, vector or component, or a component that isn't
    finite, take no part. Shorter vectors count as filled up with 0. Rows that
    repeat an id count as rows of their own, but never as each other's positives.
    Without rows, anchors, positives or negatives there is no result row; other
    columns play no part.
    """
    rows = _usable(vectors, id_column, label, vector)
    anchors = _numbered(rows.where(is_anchor), "anchors")
    found = []
    for start in range(0, anchors.count(), block):
        part = anchors.where(F.col("anchor").between(start, start + block - 1)).orderBy("anchor").toArrow()
        best = written(_positives(rows, part, positives), "positives")
        slots = written(_slot_leaders(rows, part, best.toArrow(), negatives, share), "slot-negatives")
        found.append((best, slots))
    if not found:
        return _answers(*[vectors.sparkSession.createDataFrame([], _FOUND_SCHEMA + ", place int")] * 2, negatives, share)
    best, slots = (reduce(DataFrame.union, tables) for tables in zip(*found))
    return _answers(best, slots, negatives, share)


def _answers(positives: DataFrame, slots: DataFrame, k: int, share: int) -> DataFrame:
    """Each positive's window, read from the slots of its anchor in descending order."""
    # At most k rows of each slot, and as many slots as positives.
    ordered = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), F.col("vec_id").alias("id")))).alias("below"))
    inside = F.filter("below", lambda n: (-n["minus"] <= F.col("score")) & (-n["minus"] * 100 >= F.col("score") * share))
    return (positives.join(ordered, "anchor")
            .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                    F.posexplode(F.slice(inside, 1, k)).alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score",
                    (-F.col("negative.minus")).alias("negative_score")))
