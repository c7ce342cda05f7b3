"""Structured Streaming over post crawls.

Three continuous jobs read crawl files as they land:

* latest crawls -- every micro-batch is merged into a ``CrawlTable``;
  the merge is idempotent, so a micro-batch replayed after a restart changes
  nothing, and rows arriving after a later crawl of the same post lose;
* hourly volume -- crawl rows per creation hour, and distinct posts per
  creation hour after a stateful de-duplication on hour and ``tweet_id``;
* daily hashtag word counts -- counts per (date, token) over each post's latest
  crawl, which is kept in the state and written whenever it changes.

Counts are kept in Spark's state store (restart-safe through the
checkpoint location) and emitted in update mode: each micro-batch writes
only the keys it changed, under ``epoch=<id>``; reading takes, per key, the
value of the latest epoch. A replayed epoch rewrites its own folder with the
same rows, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions import calendar
from echoframe.functions.text import list_word_tokens
from echoframe.operators.crawl_merge import CrawlTable
from echoframe.sources import storage
from echoframe.sources.tweets import TWEET_SCHEMA


def crawl_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Crawl rows of the Parquet files landing in the folder ``source``, or of the single file ``source``."""
    reader = spark.readStream.schema(TWEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not storage.is_folder(spark, source):  # streams read folders only
        source, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))


def run_latest_crawls(stream: DataFrame, table: CrawlTable, checkpoint: str) -> CrawlTable:
    """Merge every micro-batch of ``stream`` into ``table`` until the input is drained."""
    def merge(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, f"epoch-{epoch}")

    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    table.compact()
    return table


class UpdateLog:
    """Keyed rows written per epoch; the current value of a key is its latest epoch's.

    Reading merges the committed epochs after the newest snapshot with that
    snapshot. ``compact`` writes the current values as ``snapshot=<epoch>``,
    so a long-running stream's reads cost the epochs since the last snapshot
    rather than all epochs ever written; older folders are left in place.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], compact_after: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.compact_after = compact_after

    def write(self, batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch}")

    def _committed(self, kind: str) -> list[int]:
        prefix = f"{kind}="
        ids = [int(n[len(prefix):]) for n in storage.child_names(self.spark, self.root) if n.startswith(prefix)]
        return sorted(i for i in ids if storage.is_complete(self.spark, f"{self.root}/{kind}={i}"))

    def _pending(self) -> tuple[int | None, list[int]]:
        snapshots = self._committed("snapshot")
        base = snapshots[-1] if snapshots else None
        epochs = [e for e in self._committed("epoch") if base is None or e > base]
        return base, epochs

    def current(self) -> DataFrame:
        base, epochs = self._pending()
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(f"{self.root}/snapshot={base}")
                         .withColumn("_epoch", F.lit(base).cast("bigint")))
        if epochs:
            parts.append(self.spark.read.parquet(*[f"{self.root}/epoch={e}" for e in epochs]).withColumn(
                "_epoch", F.regexp_extract(F.input_file_name(), r"epoch=([0-9]+)", 1).cast("bigint")))
        if not parts:
            raise FileNotFoundError(f"no committed epoch under {self.root}")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in rows.columns if c not in self.keys and c != "_epoch"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_epoch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, force: bool = False) -> int | None:
        """Snapshot the current values at the latest epoch; returns that epoch, or None if skipped.

        Skipped unless at least ``compact_after`` epochs arrived since the
        last snapshot (any number when ``force``).
        """
        _, epochs = self._pending()
        if not epochs or (len(epochs) < self.compact_after and not force):
            return None
        latest = epochs[-1]
        self.current().write.mode("overwrite").parquet(f"{self.root}/snapshot={latest}")
        return latest


def _run_updates(agg: DataFrame, log: UpdateLog, checkpoint: str) -> None:
    _run(agg.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    log.compact()


def run_hourly_volume(stream: DataFrame, root: str) -> DataFrame:
    """(hour_start, posts, crawl_rows) per creation hour, from the whole stream."""
    hour_start = F.date_trunc("hour", "created_at").alias("hour_start")
    rows_log = UpdateLog(stream.sparkSession, f"{root}/crawl_rows", ["hour_start"])
    posts_log = UpdateLog(stream.sparkSession, f"{root}/posts", ["hour_start"])
    _run_updates(stream.groupBy(hour_start).agg(F.count(F.lit(1)).alias("crawl_rows")),
                 rows_log, f"{root}/_checkpoints/crawl_rows")
    posts = stream.select("tweet_id", hour_start).dropDuplicates(["tweet_id", "hour_start"])
    _run_updates(posts.groupBy("hour_start").agg(F.count(F.lit(1)).alias("posts")),
                 posts_log, f"{root}/_checkpoints/posts")
    return (posts_log.current().join(rows_log.current(), "hour_start", "full")
            .select("hour_start", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                    F.col("crawl_rows").cast("bigint").alias("crawl_rows")))


def run_daily_hashtag_counts(stream: DataFrame, root: str) -> DataFrame:
    """(date, token, c): hashtag word occurrences per creation date, each post counted by its latest crawl.

    The state keeps the latest crawl of each post, and each micro-batch writes
    the posts that it changed. Counting what is written last for each post thus
    takes back whatever an earlier crawl had, in any order of arrival.
    """
    latest = F.max_by(F.struct(calendar.date().alias("date"), "hashtags"), "crawled_at").alias("latest")
    log = UpdateLog(stream.sparkSession, f"{root}/posts", ["tweet_id"])
    _run_updates(stream.groupBy("tweet_id").agg(latest), log, f"{root}/_checkpoints/posts")
    return (log.current().select("latest.date", F.explode(list_word_tokens("latest.hashtags")).alias("token"))
            .groupBy("date", "token").agg(F.count(F.lit(1)).alias("c")))
