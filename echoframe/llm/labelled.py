"""Labelled documents to fit classifiers on, and the fold kept out of fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoframe.llm.tables import written

#: Most documents that a classifier is fitted on; scoring always covers all.
FIT_ROWS = 20_000
#: One in so many documents is held out.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is never used for fitting, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def fitting_documents(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside the held-out fold.

    The choice follows a hash of the id, so it repeats. The chosen labels are
    broadcast: ``rows`` bounds their size.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition("doc_id"), "fit-documents")
