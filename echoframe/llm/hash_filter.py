"""A bit table over hashes: fixed size however many values it stands for.

It passes every wanted value and a few others, so it only saves work before an
exact step. When the values outnumber the bits it passes nearly everything and
results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the number of bits: 8 MB as a bit array.
TABLE_BITS = 26
#: log2 of the bits of a table that is joined as rows: at most 65,536 rows.
JOINED_BITS = 22


def slot(value: Column, bits: int = TABLE_BITS) -> Column:
    return F.shiftrightunsigned(value, 64 - bits)


def _cells(hashes: DataFrame, column: str, bits: int) -> DataFrame:
    place = slot(F.col(column), bits)
    return (hashes.select(F.shiftright(place, 6).alias("cell"), (place % 64).cast("int").alias("bit"))
            .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")))


def bit_table(hashes: DataFrame, column: str, bits: int = TABLE_BITS) -> Broadcast:
    """``column`` (long hashes) as a bit array on every executor; 2**bits / 8 bytes."""
    cells = _cells(hashes, column, bits).toArrow()
    words = np.zeros(1 << (bits - 6), np.uint64)
    words[cells["cell"].to_numpy()] = cells["mask"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(words)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each of ``hashes`` (uint64), whether its bit is set in the array of a bit table."""
    place = hashes >> np.uint64(64 - int(len(table) * 64).bit_length() + 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _marked(rows: DataFrame, value: Column, hashes: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_possible``: whether the hash ``value`` may be among ``column`` of ``hashes``.

    The bits are joined as at most 2**16 rows, so the broadcast has a fixed
    bound and ``rows`` are not shuffled.
    """
    cells = _cells(hashes, column, JOINED_BITS).toDF("_cell", "_mask")
    place = slot(value, JOINED_BITS)
    bit = F.expr("shiftrightunsigned(_mask, cast(_place % 64 as int)) & 1")
    return (rows.withColumn("_place", place).withColumn("_cell", F.shiftright("_place", 6))
            .join(F.broadcast(cells), "_cell", "left").withColumn("_possible", F.coalesce(bit, F.lit(0)) == 1)
            .drop("_cell", "_place", "_mask"))


def keep_possible(rows: DataFrame, value: Column, hashes: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose hash ``value`` may be among ``column`` of ``hashes``."""
    return _marked(rows, value, hashes, column).where("_possible").drop("_possible")


def without_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``rows`` less those whose ``column`` is in ``ids``. Only rows that may have to go are shuffled."""
    marked = _marked(rows, F.xxhash64(column), ids.select(F.xxhash64(column).alias("_h")), "_h")
    rest = marked.where("not _possible").drop("_possible").select(rows.columns)
    return rest.union(marked.where("_possible").join(ids.select(column), column, "left_anti").select(rows.columns))
