"""Passages of a benchmark found in a corpus through a positional inverted index.

The index holds postings (term, document, position) of the benchmark's terms.
A phrase is looked up by its rarest term; the other terms' postings, each
shifted back by its place in the phrase, must then meet at the same start.
Documents stay where they are: only postings are shuffled, and only of positions
that lie in a long enough run of benchmark terms to hold a phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.byte_text import LOWER, SpanHashes, slices, text_bytes, word_bytes, word_spans
from echoframe.llm.hash_filter import bit_table, may_hold
from echoframe.llm.tables import table, written

#: Words of a phrase; a shorter benchmark item is one phrase.
PHRASE_WORDS = 13
#: A document is contaminated if phrases cover at least one in so many of its words.
COVERED_ONE_IN = 20


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The words of a batch's texts as 64-bit hashes, and each row's first word."""
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, word_bytes(alphanumeric=True))
    return SpanHashes(data).of(starts, ends).view(np.int64), first


def phrases(items: DataFrame, id_column: str = "item_id", text_column: str = "text",
            length: int = PHRASE_WORDS) -> DataFrame:
    """Each phrase of each item as ``item_id`` and ``terms``, its word hashes in order.

    Items that are null or have no words have no phrase.
    """
    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, first = _terms(batch)
            ids, found = [], []
            for item, start, stop in zip(batch.column("item_id").to_pylist(), first[:-1], first[1:]):
                own = words[start:stop]
                for k in range(max(1, len(own) - length + 1) if len(own) else 0):
                    ids.append(item)
                    found.append(own[k:k + length])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.list_(pa.int64()))],
                                             ["item_id", "terms"])

    return (items.select(F.col(id_column).cast("string").alias("item_id"), F.col(text_column).alias("text"))
            .mapInArrow(windows, "item_id string, terms array<long>"))


def postings(docs: DataFrame, terms: DataFrame, shortest: int) -> DataFrame:
    """(term, doc_id, position) wherever at least ``shortest`` words in a row may be in ``terms``."""
    known = bit_table(terms, "term")

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, first = _terms(batch)
            hit = may_hold(known.value, words.view(np.uint64))
            # Runs of known words end where a row ends.
            edge = np.ones(len(words) + 1, bool)
            edge[1:-1] = hit[1:] != hit[:-1]
            edge[first] = True
            cuts = np.flatnonzero(edge)
            keep = hit & np.repeat(np.diff(cuts) >= shortest, np.diff(cuts))
            at = np.flatnonzero(keep)
            row = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[at]), batch.column("doc_id").take(pa.array(row)), pa.array((at - first[row]).astype(np.int32))],
                ["term", "doc_id", "position"])

    return docs.mapInArrow(found, "term long, doc_id long, position int")


def phrase_matches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, start, length, phrase) of every occurrence of the phrases ``wanted`` in ``docs``.

    ``wanted`` has ``phrase`` (a long) and ``terms``; equal phrases should be given once.
    Phrases shorter than the longest have an index of their own: it must list
    shorter runs of known words, but only of the few words in short phrases.
    """
    longest = wanted.agg(F.max(F.size("terms"))).first()[0] or 0
    short = wanted.where(F.size("terms") < longest)
    found = _indexed_matches(docs, wanted.where(F.size("terms") == longest))
    return found if short.isEmpty() else found.union(_indexed_matches(docs, short))


def _indexed_matches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The occurrences of ``wanted`` by one index, whose runs are as long as the shortest phrase."""
    terms = written(wanted.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term")),
                    "index-terms")
    shortest = terms.agg(F.min("length")).first()[0] or 1
    index = written(postings(docs, terms, shortest), "index-postings")
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    rarest = written(terms.join(counts, "term").groupBy("phrase", "length")
                     .agg(F.min(F.struct("n", "place", "term")).alias("rarest"), F.count("*").alias("known"))
                     .where("known = length").select("phrase", "length", "rarest.place", "rarest.term"), "index-rarest")
    candidates = written(index.join(rarest, "term").where("position >= place")
                         .select("doc_id", (F.col("position") - F.col("place")).alias("start"), "phrase"), "index-candidates")
    expected = candidates.join(terms, "phrase").withColumn("position", F.col("start") + F.col("place"))
    return (expected.join(index, ["doc_id", "position", "term"]).groupBy("doc_id", "start", "phrase", "length")
            .agg(F.count_distinct("place").alias("met")).where("met = length").drop("met"))


def proximity_matches(docs: DataFrame, wanted: DataFrame, within: int) -> DataFrame:
    """(doc_id, start, phrase) where all distinct terms of a phrase lie in ``within`` words from ``start``, in any order."""
    terms = written(wanted.select("phrase", F.explode(F.array_distinct("terms")).alias("term")), "near-terms")
    index = written(postings(docs, terms, 1), "near-postings")
    sizes = terms.groupBy("phrase").agg(F.count("*").alias("terms"))
    hits = index.join(terms, "term").select("phrase", "doc_id", F.col("position").alias("at"), "term")
    starts = hits.select("phrase", "doc_id", F.col("at").alias("start"))
    # Windows cover at most two neighbouring cells of their own length.
    cell = lambda c: F.floor(F.col(c) / within)
    near = (starts.withColumn("cell", F.explode(F.array(cell("start"), cell("start") + 1)))
            .join(hits.withColumn("cell", cell("at")), ["phrase", "doc_id", "cell"])
            .where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + within)))
    return (near.groupBy("phrase", "doc_id", "start").agg(F.count_distinct("term").alias("met")).join(sizes, "phrase")
            .where("met = terms").select("doc_id", "start", "phrase"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS,
                      covered_one_in: int = COVERED_ONE_IN) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), how much of it is benchmark text.

    ``n_words``, ``n_hit`` (words inside any phrase of an item), ``items`` (ids of
    the items with such phrases, sorted) and ``contaminated``. Null and empty
    texts have no words and are clean. Rows that repeat a doc_id get the hits of
    all of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = written(phrases(benchmark, length=length).withColumn("phrase", F.xxhash64("terms")), "benchmark-phrases")
    matches = written(phrase_matches(docs, found.select("phrase", "terms").distinct()), "benchmark-matches")
    hits = (matches.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word"))
            .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = (matches.select("doc_id", "phrase").distinct().join(found.select("phrase", "item_id").distinct(), "phrase")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            first = word_spans(data, offsets, word_bytes(alphanumeric=True))[2]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first))], ["doc_id", "n_words"])

    return (docs.mapInArrow(counted, "doc_id long, n_words long")
            .join(written(hits.join(items, "doc_id"), "benchmark-hits"), "doc_id", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * covered_one_in >= F.col("n_words"))))


def benchmark_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
