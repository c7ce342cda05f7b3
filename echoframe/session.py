"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job of the package relies on: UTC wall clock, adaptive query
# execution with skew-join splitting (hot users and the empty-list marker are
# heavy join keys), a disk-backed streaming state store, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams keep a key for every post; RocksDB holds that
    # state off the JVM heap, and changelog checkpointing writes only the
    # changes of each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Session setting with the name of the current run, see :func:`start_run`.
RUN_NAME = "spark.echoframe.run"


def build_session(
    app_name: str = "echoframe",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(BASE_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, settings[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and streaming progress below it, so
    on a cluster it must be a shared file system. When the setting is absent
    and the session runs in local mode (one machine), a private folder under
    the system temporary directory is created and registered instead; on a
    cluster the missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="echoframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


_numbers: Counter[tuple[str, str]] = Counter()

#: The folder that :func:`work_dir` uses in place of the general one.
_inner: ContextVar[str | None] = ContextVar("inner", default=None)


@contextmanager
def work_below(folder: str) -> Iterator[None]:
    """Folders for jobs are made below ``folder``, and numbered for themselves."""
    before = _inner.set(folder)
    try:
        yield
    finally:
        _inner.reset(before)


def start_run(spark: SparkSession, name: str) -> None:
    """Name the jobs that follow, so that the same jobs under the same name go on where they stopped.

    Their folders then depend on the name and the order of the jobs alone. Give
    each job, or fixed series of jobs, a name of its own, and start it with this
    call both the first time and after a stop.
    """
    spark.conf.set(RUN_NAME, name)
    _numbers.clear()


def work_dir(spark: SparkSession, job: str) -> str:
    """A folder for ``job`` under the checkpoint root: a fresh one, or the same one again in a named run."""
    root = _inner.get() or os.path.join(checkpoint_root(spark), "echoframe")
    run = spark.conf.get(RUN_NAME, None)
    if not run:
        return os.path.join(root, job, uuid.uuid4().hex)
    root = _inner.get() or os.path.join(root, "runs", run)
    _numbers[root, job] += 1
    return os.path.join(root, f"{job}-{_numbers[root, job]}")
