"""Posts delivered as text lines per split, with column names and labels in files of their own."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.sources.storage import written

SPLITS = ("train", "validation", "test")
#: Columns that a split's lines lack, though the side file names them.
ABSENT = {"test": ("tweet_id",)}


class LabelCountMismatch(ValueError):
    """The label file and the training lines differ in number."""


def column_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the side file ``path``, in order, separated by white space."""
    return [name for row in spark.read.text(path, wholetext=True).collect() for name in row["value"].split()]


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, value): the lines of the text files in ``path``, numbered from 0, files in order of their names.

    Spark reads a file in blocks, and the lines of a block stay in order. So only
    the number of lines in each block is needed to number all of them.
    """
    lines = written(spark.read.option("lineSep", "\n").text(path)
                    .select("value", F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.file_block_start").alias("block"))
                    .withColumn("place", F.monotonically_increasing_id()), "delivered-lines")
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = blocks.select("file", "block", F.expr("sum(n) over (order by file, block) - n - first").alias("shift"))
    # One row for each block of a file.
    return (lines.join(F.broadcast(before), ["file", "block"])
            .select((F.col("place") + F.col("shift")).alias("line_no"), "value"))


def load_splits(spark: SparkSession, names_path: str, split_paths: Mapping[str, str], label_path: str,
                kinds: Mapping[str, str], absent: Mapping[str, Sequence[str]] = ABSENT) -> DataFrame:
    """(row_id, split, columns..., label): the delivered splits as one table.

    Which field of a line is which column comes from the side file alone;
    ``kinds`` gives the columns to return and their types. ``row_id`` counts
    through the splits in the order of ``split_paths``. Line i of ``label_path``
    is the label of training line i. A field that doesn't fit its type is NULL,
    and so are columns that a split lacks.
    """
    names = column_names(spark, names_path)
    unknown = set(kinds) - set(names)
    if unknown:
        raise ValueError(f"{names_path} doesn't name {', '.join(sorted(unknown))}")
    out, before = None, 0
    for split, path in split_paths.items():
        lines = numbered_lines(spark, path)
        count = lines.count()
        present = [n for n in names if n not in absent.get(split, ())]
        fields = F.split("value", "\t", -1)
        rows = lines.select(
            "line_no", (F.col("line_no") + before).alias("row_id"), F.lit(split).alias("split"),
            *[(F.get(fields, F.lit(present.index(name))).try_cast(kind) if name in present else F.lit(None).cast(kind)).alias(name)
              for name, kind in kinds.items()])
        if split == "train":
            labels = numbered_lines(spark, label_path)
            if labels.count() != count:
                raise LabelCountMismatch(f"{labels.count()} labels for {count} training lines")
            rows = rows.join(labels.select("line_no", F.col("value").try_cast("double").alias("label")), "line_no", "left")
        else:
            rows = rows.withColumn("label", F.lit(None).cast("double"))
        rows = rows.drop("line_no")
        out = rows if out is None else out.unionByName(rows)
        before += count
    return out
