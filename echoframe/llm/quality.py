"""Quality scores of documents from the shape of their text.

The features count kinds of bytes, words and repeated words and lines over the
whole text; an additive model (:mod:`echoframe.llm.additive_model`) turns them
into the probability that a document is good.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm import additive_model
from echoframe.llm.byte_text import (LOWER, SpanHashes, mixed, row_of, slices, text_bytes, word_bytes,
                                     word_spans)
from echoframe.llm.labelled import FIT_ROWS, fitting_documents, held_out
from echoframe.llm.tables import table

#: A document counts as good from this probability on.
THRESHOLD = 0.3


def _byte_kinds() -> np.ndarray:
    """0 lower case, 1 upper case, 2 digit, 3 blank, 4 line end, 5 prose punctuation, 6 other ASCII, 7 not ASCII."""
    kinds = np.full(256, 6, np.int64)
    kinds[128:] = 7
    for kind, members in ((0, "abcdefghijklmnopqrstuvwxyz"), (1, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (2, "0123456789"),
                          (3, " \t\r"), (4, "\n"), (5, ".,;:'\"?()-")):
        kinds[[ord(c) for c in members]] = kind
    return kinds


_KINDS = _byte_kinds()


def _repeated_share(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row, the share of its parts (by size) that equal an earlier part of the row."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes + mixed(rows.astype(np.uint64) + np.uint64(1)), return_index=True)[1]] = True
    total = np.bincount(rows, sizes, n_rows)
    return np.bincount(rows, sizes * ~first, n_rows) / np.maximum(total, 1)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 13 numbers for each text; an empty text has zeros."""
    n, rows = len(offsets) - 1, row_of(offsets)
    size = np.diff(offsets)
    kinds = np.bincount(rows * 8 + _KINDS[data], minlength=8 * n).reshape(n, 8)
    hashes = SpanHashes(LOWER[data])
    starts, ends, first = word_spans(data, offsets, word_bytes())
    words, word_rows = np.diff(first), row_of(first)
    # Lines: between line ends and the edges of texts.
    edges = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    line_rows = np.searchsorted(offsets, edges[:-1], side="right") - 1
    mean_word = np.bincount(word_rows, ends - starts, n) / np.maximum(words, 1)
    ends_odd = np.bincount(word_rows, _KINDS[data[ends - 1]] == 6, n) / np.maximum(words, 1)
    return np.column_stack([
        np.log1p(size), *(kinds[:, k] / np.maximum(size, 1) for k in (1, 2, 4, 5, 6, 7)), mean_word, ends_odd,
        _repeated_share(word_rows, hashes.of(starts, ends), ends - starts, n),
        _repeated_share(line_rows, hashes.of(edges[:-1], edges[1:]), np.diff(edges), n),
        words / np.maximum(kinds[:, 4] + 1, 1), kinds[:, 1] / np.maximum(words, 1)])


_FEATURES = 13


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> additive_model.AdditiveModel:
    """A model of ``labels.quality``, from at most ``rows`` documents."""
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = features(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(list(found), pa.list_(pa.float64()))],
                                             ["doc_id", "label", "features"])

    got = (fitting_documents(docs, labels, "quality", rows)
           .mapInArrow(measured, "doc_id long, label int, features array<double>").orderBy("doc_id").toArrow())
    values = got["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, _FEATURES)
    return additive_model.fit(values, got["label"].to_numpy())


def quality_scores(docs: DataFrame, model: additive_model.AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); null and empty texts are scored alike."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = features(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(found))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    model = fit_quality(docs, table(spark, tables_dir, "labels"))
    return quality_scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
