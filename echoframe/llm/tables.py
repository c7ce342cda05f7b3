"""Intermediate tables in the shared folder of the session.

A written table cuts the lineage, survives lost executors, and is read back as
a plain scan, so that adaptive execution can split skewed joins over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echoframe.sources.storage import condensed, written

__all__ = ["condensed", "table", "written"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
