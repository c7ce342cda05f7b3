"""Removal of long strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts somewhere
else, in the same text or another, is removed. The work follows anchors: the
anchor of a string is the least hash among its substrings of ``ANCHOR`` bytes,
so equal strings have equal anchors, and neighbouring strings mostly share one.

1. A string reaches at least ``SIDE`` bytes past its anchor on the left or on the
   right. Anchors that come up once with either side can't lie in a repeated string,
   even if the bytes of the anchor alone are common.
2. Around the others, each run of strings with one anchor is cut out. Runs that
   are equal as a whole are counted first, so copies are handled once.
3. Distinct runs with the same anchor are compared string by string, if one of them
   isn't known to be repeated yet.
4. What is found repeated is mapped back to the texts and removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.byte_text import SpanHashes, slices, text_bytes
from echoframe.llm.hash_filter import bit_table, keep_possible, may_hold
from echoframe.llm.tables import condensed, table, written

LENGTH = 200
ANCHOR = 64
#: Bytes beside its anchor that a string has on one side at least.
SIDE = (LENGTH - ANCHOR) // 2
#: Strings compared at a time.
CHUNK = 1 << 19
#: Anchors with more distinct runs than this are compared as rows, not within a task.
CROWDED = 5_000


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` neighbouring values, by the first."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.concatenate((values, np.repeat(values[-1:], -len(values) % width))).reshape(-1, width)
    upto = best.accumulate(padded, axis=1).ravel()
    onward = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(onward[:count], upto[width - 1:width - 1 + count])


def _string_anchors(data: np.ndarray, offsets: np.ndarray, hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each string by its start, 0 where a text ends before the string does; and all anchor candidates."""
    parts = hashes.windows(ANCHOR)
    least = _sliding(np.minimum, parts, LENGTH - ANCHOR + 1)
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least))
    return np.where(room >= LENGTH, least, np.uint64(0)), parts


def _places(anchors: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Every place that is the anchor of a string around it."""
    beside = np.zeros(LENGTH - ANCHOR, np.uint64)
    around = _sliding(np.maximum, np.concatenate((beside, anchors, beside)), LENGTH - ANCHOR + 1)[:len(parts)]
    return np.flatnonzero((parts[:len(around)] == around) & (around > 0))


def _sides(places: np.ndarray, offsets: np.ndarray, hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors at ``places`` with their left and their right side, 0 where the text ends before."""
    row = np.searchsorted(offsets, places, side="right") - 1
    left, right = places - SIDE >= offsets[row], places + ANCHOR + SIDE <= offsets[row + 1]
    found = np.zeros((2, len(places)), np.uint64)
    found[0, left] = ~hashes.of(places[left] - SIDE, places[left] + ANCHOR)
    found[1, right] = hashes.of(places[right], places[right] + ANCHOR + SIDE)
    return found[0], found[1]


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all anchors with either side."""
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        hashes = SpanHashes(data)
        found = np.concatenate(_sides(_places(*_string_anchors(data, offsets, hashes)), offsets, hashes))
        yield pa.RecordBatch.from_arrays([pa.array(found[found > 0].view(np.int64))], ["side"])


def _runs(repeated: Broadcast, wanted: Broadcast | None = None):
    """Runs of strings with one anchor that has a side in ``repeated``: anchor, hash of the run, its place and
    whether it holds that anchor twice.

    Given the anchors ``wanted``, only their runs, and in place of the rest their texts, once for each distinct
    run that a task meets.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            hashes = SpanHashes(data)
            anchors, parts = _string_anchors(data, offsets, hashes)
            # Runs start where the anchor changes or a text begins.
            starts_run = np.ones(len(anchors), bool)
            starts_run[1:] = anchors[1:] != anchors[:-1]
            starts_run[offsets[:-1][offsets[:-1] < len(anchors)]] = True
            starts = np.flatnonzero(starts_run)
            ends = np.append(starts[1:], len(anchors)) + LENGTH - 1
            own = anchors[starts]
            keep = own > 0 if wanted is None else (own > 0) & may_hold(wanted.value, own)
            starts, ends, own = starts[keep], ends[keep], own[keep]

            places = _places(anchors, parts)
            left, right = _sides(places, offsets, hashes)
            places = places[(left > 0) & may_hold(repeated.value, left) | (right > 0) & may_hold(repeated.value, right)]
            first = np.searchsorted(places, starts)
            count = np.searchsorted(places, ends - ANCHOR, side="right") - first
            of_run = np.repeat(np.arange(len(starts)), count)
            inside = places[np.arange(len(of_run)) + np.repeat(first - np.cumsum(count) + count, count)]
            times = np.bincount(of_run[parts[inside] == own[of_run]], minlength=len(starts))
            keep = times > 0
            starts, ends, own, times = starts[keep], ends[keep], own[keep], times[keep]
            found = hashes.of(starts, ends).view(np.int64)
            if wanted is not None:
                new = [k for k, h in enumerate(found.tolist()) if h not in given and not given.add(h)]
                starts, ends, own, found = starts[new], ends[new], own[new], found[new]
            columns = {"anchor": pa.array(own.view(np.int64)), "run": pa.array(found)}
            if wanted is not None:
                raw = data.tobytes()
                columns["body"] = pa.array([raw[a:b] for a, b in zip(starts, ends)], pa.binary())
            else:
                row = np.searchsorted(offsets, starts, side="right") - 1
                columns |= {"size": pa.array(ends - starts), "twice": pa.array(times > 1),
                            "doc_id": batch.column("doc_id").take(pa.array(row)), "start": pa.array(starts - offsets[row])}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _stretches(strings: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring repeated strings in runs that begin at ``first``: run number, start and end byte."""
    edge = np.concatenate(([False], strings, [False]))
    change = edge[1:] != edge[:-1]
    change[first] |= edge[1:][first] | edge[:-1][first]
    cuts = np.flatnonzero(change)
    cuts = np.append(cuts, len(strings)) if len(cuts) and cuts[-1] != len(strings) else cuts
    starts, ends = cuts[:-1], cuts[1:]
    on = strings[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[on], ends[on]
    number = np.searchsorted(first, starts, side="right") - 1
    return number, starts - first[number], ends - first[number] + LENGTH - 1


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (run, from, to) of runs that come sorted by anchor: anchor, run, body. Equal runs count once."""
    held: dict[int, bytes] = {}
    size, last = 0, None

    def compared() -> pa.RecordBatch:
        lengths = np.array([len(body) for body in held.values()])
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(held.values()), np.uint8)
        counts = lengths - LENGTH + 1
        first = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(ends - lengths - first, counts)
        _, which, n = np.unique(SpanHashes(data).windows(LENGTH)[at], return_inverse=True, return_counts=True)
        number, start, end = _stretches(n[which] > 1, first)
        return pa.RecordBatch.from_arrays([pa.array(np.array(list(held))[number]), pa.array(start), pa.array(end)],
                                          ["run", "from", "to"])

    for batch in batches:
        for anchor, run, body in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != last and size >= CHUNK:
                yield compared()
                held, size = {}, 0
            if run not in held:
                held[run] = body
                size += len(body) - LENGTH + 1
            last = anchor
    if held:
        yield compared()


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of each run (run, body) as a row."""
    for batch in batches:
        for run, body in zip(*(c.to_pylist() for c in batch.columns)):
            found = SpanHashes(np.frombuffer(body, np.uint8)).windows(LENGTH)
            n = len(found)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(n, run)), pa.array(np.arange(n))],
                                             ["string", "run", "from"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, from, to): byte ranges of ``docs`` (doc_id, text) covered by repeated strings. They may overlap."""
    sides = written(docs.mapInArrow(_anchors, "side long").groupBy("side").count().where("count > 1").select("side"),
                    "passages-sides")
    repeated = bit_table(sides, "side")
    places = written(docs.mapInArrow(_runs(repeated), "anchor long, run long, size long, twice boolean, doc_id long, start long"),
                     "passages-places")
    by_run = written(places.groupBy("anchor", "run", "size", "twice").agg(F.count("*").alias("copies")), "passages-by-run")
    # Runs that come up more than once are repeated as a whole.
    whole = by_run.where("copies > 1").select("run", F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))
    # The others may share strings with any run of their anchor, or within themselves.
    by_anchor = written(by_run.groupBy("anchor").agg(F.count("*").alias("n_runs"), F.min("copies").alias("copies"),
                                                     F.max("twice").alias("twice"))
                        .where("copies = 1 and (n_runs > 1 or twice)"), "passages-by-anchor")
    crowded = written(by_anchor.where(F.col("n_runs") > CROWDED).select("anchor"), "passages-crowded")

    bodies = lambda anchors: docs.mapInArrow(_runs(repeated, bit_table(anchors, "anchor")), "anchor long, run long, body binary")
    result = "run long, from long, to long"
    within = (bodies(by_anchor).join(crowded, "anchor", "left_anti").repartition("anchor")
              .sortWithinPartitions("anchor").select("anchor", "run", "body").mapInArrow(_compared, result))
    strings = written(bodies(crowded).join(crowded, "anchor", "left_semi").dropDuplicates(["run"]).select("run", "body")
                      .mapInArrow(_strings, "string long, run long, from long"), "passages-strings")
    shared = written(strings.groupBy("string").count().where("count > 1").select("string"), "passages-shared")
    across = strings.join(shared, "string").select("run", "from", (F.col("from") + LENGTH).alias("to"))
    found = written(whole.union(within).union(across).distinct(), "passages-found")
    return places.join(found, "run").select("doc_id", (F.col("start") + F.col("from")).alias("from"),
                                            (F.col("start") + F.col("to")).alias("to"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "row_id", "n_removed", "n_spans", "kept"]
    for batch in slices(batches, "text"):
        rows = []
        for doc_id, row_id, text, stretches in zip(*(c.to_pylist() for c in batch.columns)):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            depth = np.zeros(len(raw) + 1, np.int64)
            np.add.at(depth, [s["from"] for s in stretches], 1)
            np.add.at(depth, [s["to"] for s in stretches], -1)
            gone = np.cumsum(depth[:-1]) > 0
            rows.append((doc_id, row_id, int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), raw[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 4, pa.binary()))], names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, row_id, n_removed, n_spans, kept) of the texts that lose something; ``kept`` holds the bytes that stay.

    Lengths and places count bytes of UTF-8. Null, empty and short texts lose
    nothing. Rows that repeat a doc_id are cut one by one; ``row_id``, a hash of
    doc_id and text, tells them apart unless they are equal.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "text")
    stretches = condensed(docs.sparkSession, "passages-stretches", lambda: (
        repeated_stretches(rows.withColumnRenamed("row_id", "doc_id")).distinct().groupBy(F.col("doc_id").alias("row_id"))
        .agg(F.collect_list(F.struct("from", "to")).alias("stretches"))))
    touched = keep_possible(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text"), F.col("row_id"),
                            stretches, "row_id")
    return touched.join(stretches, "row_id").select("doc_id", "row_id", "text", "stretches").mapInArrow(
        _cut, "doc_id long, row_id long, n_removed long, n_spans long, kept binary")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses, and a digest of what stays."""
    docs = table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    # Equal rows are cut alike.
    cut = written(without_repeats(docs).select("row_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")).distinct(),
                  "passages-cut")
    whole = docs.select("doc_id", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_id"),
                        F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return whole.join(cut, "row_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"))
