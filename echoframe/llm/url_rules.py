"""Allow and block rules for urls, matched by a sorted sweep.

A host is turned round (``www.example.org`` becomes ``org.example.www.``), so a
rule for a host and its subdomains covers one interval of the sorted urls, and
the intervals of nested rules nest. A task walks through its part of the order
and keeps a stack of the rules whose intervals are open; the longest rule on the
stack whose path fits decides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.tables import table

#: What becomes of urls that no rule fits.
DEFAULT_VERDICT = "allow"
#: The rules of the registered report: verdict, and host with path.
REPORT_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
                ("allow", "com/fr/"), ("block", "com/de/"))
#: Urls sampled to cut the sorted order into even parts; only balance depends on it.
SPLIT_SAMPLE = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RESULT = "id long, host string, path string, rule string, verdict string"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, ASCII letters lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def turned_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


@dataclass
class _OpenRule:
    """A host whose interval is open, with its rules by path length."""

    prefix: str
    rules: dict[int, dict[str, tuple[str, str]]]

    def best(self, path: str) -> tuple[int, int, str, str] | None:
        for size in sorted(self.rules, reverse=True):
            if found := self.rules[size].get(path[:size]):
                return len(found[0]), len(self.prefix), *found
        return None


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of part, turned host, and rules before urls."""
    stack: list[_OpenRule] = []
    part = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["part"] != part:
                part, stack = row["part"], []
            while stack and not row["turned"].startswith(stack[-1].prefix):
                stack.pop()
            if row["rule"] is not None:
                if not stack or stack[-1].prefix != row["turned"]:
                    stack.append(_OpenRule(row["turned"], {}))
                same = stack[-1].rules.setdefault(len(row["path"]), {})
                same[row["path"]] = min(same.get(row["path"], (row["rule"], "~")), (row["rule"], row["verdict"]))
                continue
            found = max((x for x in (open_.best(row["path"]) for open_ in stack) if x), default=None)
            out.append((row["id"], row["host"], row["path"], *(found[2:] if found else (None, None))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 5, [pa.int64()] + [pa.string()] * 4)],
            ["id", "host", "path", "rule", "verdict"])


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per row of ``urls``: id, host, path, the longest fitting rule, verdict.

    ``rules`` has ``verdict`` and ``rule`` (a host, then a path from its first
    ``/``). A rule fits its host and all subdomains if the url's path starts
    with the rule's path. Of two rules with equal text, ``allow`` wins. A url
    that is null or has no ``://`` has an empty host and path, and fits no rule.
    """
    spark = urls.sparkSession
    pages = urls.select(F.col(id_column).cast("long").alias("id"), url_host(F.col(url_column)).alias("host"),
                        url_path(F.col(url_column)).alias("path")).withColumn("turned", turned_host(F.col("host")))
    # Cuts through the order of host, path and id; a bounded sample, so hot hosts are cut too.
    place = F.struct("turned", "path", F.xxhash64("id").alias("tie"))
    sample = (pages.select(place.alias("place")).orderBy(F.xxhash64("place")).limit(SPLIT_SAMPLE)
              .orderBy("place").toArrow())
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    picks = np.unique(np.linspace(0, max(0, len(sample) - 1), n_parts + 1).astype(int)[1:-1]) if len(sample) else []
    cuts = [(x["turned"], x["path"], x["tie"]) for x in sample["place"].take(pa.array(picks, pa.int64())).to_pylist()]

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("turned", "path", "tie")))
            yield batch.append_column("part", pa.array([bisect_right(cuts, k) for k in keys], pa.int32()))

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each rule once for each part that its interval touches."""
        for batch in batches:
            turned = batch.column("turned").to_pylist()
            first = np.array([bisect_left(cuts, (t,)) for t in turned], int)
            last = np.array([bisect_right(cuts, (t + "\U0010FFFF",)) for t in turned], int)
            rows = np.repeat(np.arange(len(turned)), last - first + 1)
            nth = np.arange(len(rows)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
            yield pc.take(batch, pa.array(rows)).append_column("part", pa.array(first[rows] + nth, pa.int32()))

    columns = "id long, host string, path string, turned string, tie long, rule string, verdict string"
    blank = lambda name: F.lit(None).cast("string").alias(name)
    url_rows = pages.select("id", "host", "path", "turned", F.xxhash64("id").alias("tie"), blank("rule"),
                            blank("verdict"))
    rule_rows = (rules.where("rule is not null")
                 .withColumn("host", F.translate(F.expr("left(rule, instr(concat(rule, '/'), '/') - 1)"), _UPPER, _LOWER))
                 .select(F.lit(None).cast("long").alias("id"), "host", F.expr("substring(rule, 1 + length(host))").alias("path"),
                         turned_host(F.col("host")).alias("turned"), F.lit(0).cast("long").alias("tie"), "rule", "verdict"))
    schema = f"{columns}, part int"
    events = url_rows.mapInArrow(dealt, schema).unionByName(rule_rows.mapInArrow(spread, schema))
    return (events.repartition("part").sortWithinPartitions("part", "turned", F.col("rule").isNull(), "path")
            .select("part", "turned", "id", "host", "path", "rule", "verdict").mapInArrow(_sweep, _RESULT)
            .select(F.col("id").alias(id_column), "host", "path", "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url, judged by the rules of ``REPORT_RULES``."""
    rules = spark.createDataFrame(REPORT_RULES, "verdict string, rule string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)
