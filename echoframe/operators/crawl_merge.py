"""Current-state post table from crawl batches.

A post's state is its latest crawl (greatest ``crawled_at``; crawls tied
there are identical) plus the set of its distinct crawl times. Merging two
states takes the later crawl and the union of the sets, which is
idempotent, commutative and associative: replaying a batch, reordering
batches or cutting the input differently gives the same table.

``CrawlTable`` stores each merged batch once, as a keyed partial state
under ``<root>/batches/batch=<id>``; a batch id that is already committed
is skipped. Reading the table merges the committed batch states by
``tweet_id`` (one aggregation), so a new batch costs its own size instead of
a rewrite of the whole table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.sources import storage
from echoframe.sources.tweets import TWEET_COLUMNS

STATE_COLUMNS = [c for c in TWEET_COLUMNS if c not in ("tweet_id", "crawled_at")]
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def crawl_states(crawls: DataFrame) -> DataFrame:
    """(tweet_id, latest struct, crawl_times) per post of a set of crawls."""
    latest = F.struct(F.col("crawled_at"), *[F.col(c) for c in STATE_COLUMNS])
    return crawls.groupBy("tweet_id").agg(
        F.max(latest).alias("latest"), F.array_sort(F.collect_set("crawled_at")).alias("crawl_times"))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge partial states that may repeat a tweet_id."""
    return states.groupBy("tweet_id").agg(
        F.max("latest").alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("crawl_times")))).alias("crawl_times"))


def state_table(states: DataFrame) -> DataFrame:
    """The public columns: the latest crawl, crawl_count and first_crawled_at."""
    return states.select(
        "tweet_id", *[F.col(f"latest.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("latest.crawled_at").alias("crawled_at"),
        F.size("crawl_times").cast("bigint").alias("crawl_count"),
        F.array_min("crawl_times").alias("first_crawled_at"))


class CrawlTable:
    """A persistent current-state post table keyed by tweet_id under ``root``.

    ``compact`` folds the committed batches into a snapshot of merged states
    that records which batch ids it covers; reads merge the newest snapshot
    with the batches it does not cover, so their cost follows the batches
    since the last snapshot. Nothing is deleted: older batches and
    snapshots stay in place.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after

    def _batch_path(self, batch_id: str) -> str:
        return f"{self.root}/batches/batch={batch_id}"

    def _snapshot_path(self, number: int) -> str:
        return f"{self.root}/snapshots/snap={number}"

    def committed_batches(self) -> list[str]:
        names = storage.child_names(self.spark, f"{self.root}/batches")
        ids = [n.split("=", 1)[1] for n in names if n.startswith("batch=")]
        return [b for b in ids if storage.is_complete(self.spark, self._batch_path(b))]

    def _latest_snapshot(self) -> int | None:
        names = storage.child_names(self.spark, f"{self.root}/snapshots")
        numbers = [int(n.split("=", 1)[1]) for n in names if n.startswith("snap=")]
        done = [n for n in numbers if storage.is_complete(self.spark, f"{self._snapshot_path(n)}/states")]
        return max(done) if done else None

    def _pending(self) -> tuple[int | None, list[str]]:
        snapshot = self._latest_snapshot()
        covered: set[str] = set()
        if snapshot is not None:
            covers = self.spark.read.parquet(f"{self._snapshot_path(snapshot)}/covers")
            covered = {r["batch_id"] for r in covers.collect()}
        return snapshot, [b for b in self.committed_batches() if b not in covered]

    def merge(self, crawls: DataFrame, batch_id: str) -> bool:
        """Merge one batch of crawl rows; returns False when the batch was already merged.

        A batch interrupted before its commit marker is rewritten whole on
        the next attempt (overwrite of its own folder only).
        """
        if not _BATCH_ID.match(batch_id):
            raise ValueError(f"batch id must match {_BATCH_ID.pattern}: {batch_id!r}")
        path = self._batch_path(batch_id)
        if storage.is_complete(self.spark, path):
            return False
        crawl_states(crawls).write.mode("overwrite").parquet(path)
        return True

    def states(self) -> DataFrame:
        snapshot, pending = self._pending()
        paths = [self._batch_path(b) for b in pending]
        if snapshot is not None:
            paths.append(f"{self._snapshot_path(snapshot)}/states")
        if not paths:
            raise FileNotFoundError(f"no committed batch under {self.root}")
        return merge_states(self.spark.read.parquet(*paths))

    def current(self) -> DataFrame:
        """One row per tweet_id: its latest crawl, crawl_count, first_crawled_at."""
        return state_table(self.states())

    def compact(self, force: bool = False) -> int | None:
        """Write a snapshot of the merged states; returns its number, or None if skipped.

        Skipped unless at least ``compact_after`` batches are not covered by
        the newest snapshot (any number when ``force``). The list of covered
        batch ids is written before the states, and a snapshot counts only
        once its states are complete.
        """
        snapshot, pending = self._pending()
        if not pending or (len(pending) < self.compact_after and not force):
            return None
        covered = pending
        if snapshot is not None:
            old = self.spark.read.parquet(f"{self._snapshot_path(snapshot)}/covers")
            covered = sorted({r["batch_id"] for r in old.collect()} | set(pending))
        number = (snapshot or 0) + 1
        path = self._snapshot_path(number)
        (self.spark.createDataFrame([(b,) for b in covered], "batch_id string")
         .write.mode("overwrite").parquet(f"{path}/covers"))
        self.states().write.mode("overwrite").parquet(f"{path}/states")
        return number
