"""Learned word vectors as a folder that later jobs load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SavedVectors:
    """Vectors of ``size`` numbers by ``token``, and the ``groups`` that they were fitted to."""

    size: int
    vectors: DataFrame
    groups: DataFrame


def save_vectors(vectors: DataFrame, groups: DataFrame, path: str, size: int) -> None:
    """Write (token, vector) and the fitted groups below ``path``, and last a manifest that tells what there must be."""
    vectors.write.parquet(f"{path}/vectors")
    groups.write.parquet(f"{path}/groups")
    spark = vectors.sparkSession
    words = spark.read.parquet(f"{path}/vectors")
    (words.agg(F.count(F.lit(1)).alias("words")).withColumn("size", F.lit(size)).coalesce(1)
     .write.json(f"{path}/manifest"))


def load_vectors(spark: SparkSession, path: str) -> SavedVectors:
    """The model below ``path``; an error if it is incomplete."""
    manifest = spark.read.schema("words long, size int").json(f"{path}/manifest").first()
    vectors = spark.read.parquet(f"{path}/vectors")
    if manifest is None or vectors.count() != manifest["words"]:
        raise ValueError(f"the model in {path} is incomplete")
    return SavedVectors(manifest["size"], vectors, spark.read.parquet(f"{path}/groups"))
