"""Distributed dense ranks of large dictionaries.

A global ``dense_rank()`` window has no partition key and runs in a single
task, and ``StringIndexer`` collects its labels on the driver; neither fits
millions of user names. Here the distinct values are range-partitioned and
sorted, each row gets its position inside its partition, and per-partition
offsets (one row per partition) are added back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def dense_ranks(values: DataFrame, column: str, rank_name: str) -> DataFrame:
    """(``column``, ``rank_name``): zero-based rank among the sorted distinct values.

    Strings sort by code point (binary order), NULL first. The sorted table
    is checkpointed so that the offsets and the positions come from the same
    materialised partitioning.
    """
    ordered = (values.select(column).distinct()
               .repartitionByRange(column)
               .sortWithinPartitions(column)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    located = (ordered
               .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
               .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return (located.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(column, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(rank_name)))
