"""File-system checks through Hadoop's FileSystem API.

Paths may live on any Hadoop-compatible store (local, HDFS, object stores),
so existence checks and listings go through the session's Hadoop
configuration rather than the local ``os`` module.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from echoframe.session import work_below, work_dir

SUCCESS_MARKER = "_SUCCESS"

#: Spark's setting by which shuffle files go at the end of a query, not when the driver's memory is next cleaned.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Tables that :func:`written` has made since the enclosing :func:`condensed` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def free_path(spark: SparkSession, path: str, last: str = "") -> str:
    """``path``, or one like it, that is complete or not there yet: half-written folders stay as they are.

    ``last`` is the part of the folder that is written last.
    """
    tries = 0
    found = path
    while exists(spark, found) and not is_complete(spark, f"{found}{last}"):
        tries += 1
        found = f"{path}-again{tries}"
    return found


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries inside leave no shuffle files behind. Meant for those that run once, such as writes."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def _write(frame: DataFrame, path: str, by: str | None = None) -> None:
    with shuffles_freed(frame.sparkSession):
        frame.write.partitionBy(*([by] if by else [])).parquet(path)
    if (made := _made.get()) is not None:
        made.append(path)


def written(frame: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """``frame`` written below ``spark.checkpoint.dir``, in a folder per value of ``by`` if given, and read back.

    Branches of a job then share one result, and a join over the plain scan can
    be split where a key is hot, which Spark doesn't do right above an aggregate.
    In a named run, what an earlier attempt has written is read and not computed again.
    """
    path = free_path(frame.sparkSession, work_dir(frame.sparkSession, job))
    if not is_complete(frame.sparkSession, path):
        _write(frame, path, by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def condensed(spark: SparkSession, job: str, make: Callable[[], DataFrame]) -> DataFrame:
    """What ``make()`` returns, as :func:`written`, without the tables written on the way to it.

    Those are removed once the result is complete, so a long job needs disk for
    its largest step and not for the sum of its steps. Nothing but the result may
    be used afterwards. If ``make`` fails its tables stay, for a named run to go on from.
    """
    path = free_path(spark, work_dir(spark, job))
    if not is_complete(spark, path):
        steps: list[str] = []
        before = _made.set(steps)
        try:
            with work_below(f"{path}-steps"):
                _write(make(), path)
        finally:
            _made.reset(before)
        for step in steps:
            if step != path:
                fs, hpath = _fs_path(spark, step)
                fs.delete(hpath, True)
        if (outer := _made.get()) is not None:
            outer.append(path)
    return spark.read.parquet(path)
