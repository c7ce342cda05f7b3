"""Similarity join of documents by the Jaccard overlap of their word n-grams.

Small and large sets are joined differently. A small set is looked up by its
subsets of the size that two similar sets must share, and two sets with a common
subset are known to be similar without a look at their texts. A large set has
too many subsets; it is looked up in inverted lists of its rarest n-grams, one
of which any similar set must share. Where one way ends and the other begins is
chosen by what each would cost.

The result is which documents are linked, directly or through others, so a list
of n entries needs n - 1 comparisons with its first entry to start with, not all
pairs. Only entries that this leaves in different groups are compared further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.byte_text import (LOWER, SpanHashes, joined_hashes, mixed, slices, text_bytes, word_bytes,
                                     word_spans)
from echoframe.llm.components import components
from echoframe.llm.hash_filter import bit_table, keep_possible, may_hold
from echoframe.llm.tables import condensed, table, written

#: Words of a shingle, and the least overlap of a link in percent.
SHINGLE_WORDS, PERCENT = 5, 80
#: Largest set size that subset lookup is considered for.
MOST_SMALL = 26
#: log2 of the number of counters that tell common shingles from rare ones.
COUNTER_BITS = 20
_SLICES = 64
#: Text bytes turned into shingles at a time, as they take many times their size.
PART_BYTES = 1 << 18


def needed(a, b, percent: int):
    """Fewest common members of similar sets with ``a`` and ``b`` members."""
    return -(-percent * (a + b) // (100 + percent))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a shorter text is one shingle, one without words has none."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, word_bytes())
    hashes = SpanHashes(data).of(starts, ends)
    runs = joined_hashes(hashes, words)
    return [np.unique(runs[a:b - words + 1]) if b - a >= words else
            joined_hashes(hashes[a:b], b - a) if b > a else runs[:0] for a, b in zip(first[:-1], first[1:])]


def _whole(shingles: np.ndarray) -> np.uint64:
    """A hash of a set, the sum over its members: leaving one out subtracts its part."""
    return mixed(shingles).sum(dtype=np.uint64)


def _measured(words: int):
    """Rows of documents (id, set hash, set size) and of shingle counters (slice number, counts)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        names = ["doc_id", "set_hash", "n", "slice", "counts"]
        for batch in slices(batches, "text", PART_BYTES):
            sets = shingle_sets(batch.column("text"), words)
            if sets:
                counters += np.bincount(np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS), minlength=len(counters)).astype(np.uint32)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array([_whole(s) for s in sets], np.uint64).view(np.int64)),
                 pa.array([len(s) for s in sets], pa.int32()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        none = pa.nulls(_SLICES)
        yield pa.RecordBatch.from_arrays(
            [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int32()), pa.array(range(_SLICES), pa.int32()),
             pa.array([x.tobytes() for x in np.split(counters, _SLICES)], pa.binary())], names)
    return run


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of counters by slice, one batch at a time."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[number] = totals.get(number, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
                                     ["slice", "counts"])


def _commonness(measured: DataFrame) -> np.ndarray:
    """A byte for each counter, 8 times the base-2 logarithm of its count: 2**COUNTER_BITS bytes in all."""
    rows = (measured.where("slice is not null").select("slice", "counts").repartition("slice")
            .mapInArrow(_added, "slice int, counts binary").collect())
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)])
    return np.minimum(8 * np.log2(1 + counts), 255).astype(np.uint8)


def _subset_sizes(size: int, percent: int) -> range:
    """Sizes that the common part of this set and a similar one, no larger than it, can have at least."""
    return range(needed(size, -(-percent * size // 100), percent), size + 1)


def small_limit(sizes: dict[int, int], percent: int) -> int:
    """The largest set size to look up by subsets, from the number of sets of each size.

    Each subset and each entry in an inverted list costs a row, and a list entry
    as much again for comparing texts.
    """
    def subsets(n: int) -> int:
        return sum(comb(n, k) for k in _subset_sizes(n, percent))

    def entries(n: int) -> int:
        return 2 * (n - needed(n, n * percent // 100, percent) + 1)

    def cost(limit: int) -> int:
        return sum(n * (subsets(size) * (size <= limit * 100 // percent) + entries(size) * (size > limit))
                   for size, n in sizes.items())

    return min(range(MOST_SMALL * percent // 100 + 1), key=cost)


def _lookup_keys(words: int, percent: int, limit: int, common: np.ndarray, shared: Broadcast | None = None):
    """Keys by which similar sets meet: (key, width, set_hash, n, place).

    ``width`` is the size of the subset, or 0 for an entry of an inverted list,
    where ``place`` is the number of rarer shingles in the set. Given the bit
    table ``shared``, only keys that may be in it are returned.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            keys, widths, owners, sizes, places = [], [], [], [], []

            def add(found, width, owner, size, place):
                found = mixed(found + np.uint64(width))
                if shared is not None:
                    known = may_hold(shared.value, found)
                    found, place = found[known], place[known]
                keys.append(found)
                widths.append(np.full(len(found), width, np.int32))
                owners.append(np.full(len(found), owner))
                sizes.append(np.full(len(found), size, np.int32))
                places.append(place.astype(np.int32))

            done = set()
            for shingles in shingle_sets(batch.column("text"), words):
                size, owner = len(shingles), _whole(shingles)
                if not size or owner in done:
                    continue
                done.add(owner)
                if size <= limit * 100 // percent:
                    parts = mixed(shingles)
                    for width in _subset_sizes(size, percent):
                        left_out = np.array([*combinations(range(size), size - width)], int).reshape(comb(size, width), size - width)
                        found = owner - parts[left_out].sum(axis=1, dtype=np.uint64)
                        add(found, width, owner, size, np.zeros(len(found)))
                if size > limit:
                    rank = (common[shingles >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
                    count = size - -(-percent * size // 100) + 1
                    add(np.sort(np.partition(rank, count - 1)[:count] if count < size else rank), 0, owner, size, np.arange(count))
            columns = [np.concatenate(x) if x else np.zeros(0, t) for x, t in
                       ((keys, np.uint64), (widths, np.int32), (owners, np.uint64), (sizes, np.int32), (places, np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns],
                                             ["key", "width", "set_hash", "n", "place"])
    return run


def _possible(a: str, b: str, percent: int) -> str:
    """SQL: sets that first meet at these places can still share enough."""
    return (f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) and "
            f"least({a}.n - {a}.place, {b}.n - {b}.place) * {100 + percent} >= {percent} * ({a}.n + {b}.n)")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of set hashes whose sets are similar, by their texts (set_hash, text)."""
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b", PART_BYTES):
            own: dict[int, np.ndarray] = {}
            for name in "ab":
                hashes = batch.column(name).to_pylist()
                new = {h: k for k, h in enumerate(hashes) if h not in own}
                own |= zip(new, shingle_sets(batch.column(f"text_{name}").take(pa.array(new.values(), pa.int64())), words))
            same = [len(np.intersect1d(own[a], own[b], assume_unique=True)) >= needed(len(own[a]), len(own[b]), percent)
                    for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    side = lambda name: texts.toDF(name, f"text_{name}")
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(compared, "a long, b long"))


def linked_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``.

    Two documents are linked if ``100 * common >= percent * all`` of their
    distinct shingles. The component id is the least doc_id reachable by links.
    Texts that are null or have no words have no shingles and no links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = written(docs.mapInArrow(_measured(words), "doc_id long, set_hash long, n int, slice int, counts binary"), "join-measured")
    sets = measured.where("slice is null").select("doc_id", "set_hash", "n")
    named = condensed(docs.sparkSession, "join-named", lambda: _components_of_sets(docs, measured, words, percent))
    return (sets.join(named, ["set_hash", "n"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _components_of_sets(docs: DataFrame, measured: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_hash, n, component_id) of every distinct set that has members."""
    sets = measured.where("slice is null").select("doc_id", "set_hash", "n")
    # Equal sets are one node; its first document lends the text.
    nodes = written(sets.where("n > 0").groupBy("set_hash", "n").agg(F.min("doc_id").alias("doc_id")), "join-nodes")
    sizes = dict(nodes.where(F.col("n") <= MOST_SMALL).groupBy("n").count().collect())
    limit = small_limit(sizes, percent)
    common, schema = _commonness(measured), "key long, width int, set_hash long, n int, place int"
    shared = written(docs.mapInArrow(_lookup_keys(words, percent, limit, common), schema).groupBy("key")
                     .agg(F.min("set_hash").alias("least"), F.max("set_hash").alias("most"))
                     .where("least <> most").select("key"), "join-keys")
    keys = _lookup_keys(words, percent, limit, common, bit_table(shared, "key"))
    entries = written(docs.mapInArrow(keys, schema).distinct(), "join-entries")
    # The first entry of a list has the fewest shingles of its own: most others are variations of it.
    firsts = written(entries.groupBy("key", "width").agg(
        F.min(F.struct((F.col("place") / F.col("n")).alias("own"), "n", "set_hash", "place")).alias("first"))
        .select("key", "width", "first.n", "first.set_hash", "first.place"), "join-firsts")

    met = entries.alias("b").join(firsts.alias("a"), ["key", "width"]).where("a.set_hash <> b.set_hash")
    by_subset = met.where(f"width > 0 and width * {100 + percent} >= {percent} * (a.n + b.n)").select("a.set_hash", "b.set_hash")
    to_compare = met.where("width = 0 and " + _possible("a", "b", percent)).select("a.set_hash", "b.set_hash").toDF("a", "b")
    links = by_subset.toDF("a", "b").distinct()
    texts = written(_texts_of(docs, nodes, entries), "join-texts")
    links = written(links.union(_similar(written(to_compare.distinct(), "join-pairs"), texts, words, percent)), "join-links")
    groups = components(links)

    # Entries of one list that are still in different groups: compared by group first.
    lists = entries.where("width = 0").join(groups, F.col("set_hash") == F.col("node"), "left").select(
        "key", "set_hash", "n", "place", F.coalesce("component", "set_hash").alias("group"))
    lists = written(lists, "join-lists")
    by_group = written(lists.groupBy("key", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"),
                                                         F.max(F.col("n") - F.col("place")).alias("rest"), F.count("*").alias("members")), "join-groups")
    # The group with fewer members comes first, as its members are looked up first.
    apart = written(by_group.alias("a").join(by_group.alias("b"), "key").where(
        f"struct(a.members, a.group) < struct(b.members, b.group) and 100 * a.most >= {percent} * b.least and 100 * b.most >= {percent} * a.least "
        f"and least(a.rest, b.rest) * {100 + percent} >= {percent} * (a.least + b.least)")
        .select("key", F.col("a.group").alias("group"), F.col("b.group").alias("other")), "join-apart")
    pairs = (apart.join(lists, ["key", "group"]).alias("a")
             .join(lists.alias("b"), F.expr("a.key = b.key and a.other = b.group")).where(_possible("a", "b", percent))
             .select(F.col("a.set_hash").alias("a"), F.col("b.set_hash").alias("b")).distinct())
    more = written(_similar(written(pairs, "join-pairs"), texts, words, percent), "join-links")
    if not more.isEmpty():
        groups = components(groups.toDF("a", "b").union(more))

    members = written(nodes.join(groups, F.col("set_hash") == F.col("node"), "left")
                      .select("set_hash", "n", "doc_id", F.coalesce("component", "set_hash").alias("group")), "join-members")
    least = written(members.groupBy("group").agg(F.min("doc_id").alias("component_id")), "join-least")
    return members.join(least, "group").select("set_hash", "n", "component_id")


def _texts_of(docs: DataFrame, nodes: DataFrame, entries: DataFrame) -> DataFrame:
    """(set_hash, text) of the sets in ``entries`` of inverted lists."""
    wanted = written(nodes.join(entries.where("width = 0").select("set_hash").distinct(), "set_hash").select("set_hash", "doc_id"),
                     "join-wanted")
    few = keep_possible(docs, F.xxhash64("doc_id"), wanted.select(F.xxhash64("doc_id").alias("h")), "h")
    return few.join(wanted, "doc_id").dropDuplicates(["set_hash"]).select("set_hash", "text")


#: Settings of the registered report.
REPORT_WORDS, REPORT_PERCENT = 4, 85


def linked_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return linked_documents(table(spark, tables_dir, "documents"), REPORT_WORDS, REPORT_PERCENT)
