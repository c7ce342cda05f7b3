"""Group statistics attached back to posts.

Per-key statistics are computed with ``groupBy().agg()`` (partial
aggregation before the exchange, so a hot key such as the automated account
or the ``null;`` marker is reduced map-side) and then joined back to the
posts. A window over the same key would put every row of a hot key into one
task; the join instead lets adaptive execution split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoframe.sources.storage import written


def summary_aggs(measure: str, prefix: str | None = None) -> list[Column]:
    """mean, sum, min, max and sample std of ``measure``."""
    p = prefix or measure
    m = F.col(measure)
    return [F.avg(m).alias(f"{p}_mean"), F.sum(m).alias(f"{p}_sum"),
            F.min(m).alias(f"{p}_min"), F.max(m).alias(f"{p}_max"),
            F.stddev_samp(m).alias(f"{p}_std")]


def key_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per distinct ``keys``, as column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def attach(rows: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-key ``stats`` onto ``rows`` (NULL keys match nothing).

    The statistics are written first, so both sides reach the join straight
    from a shuffle and adaptive execution can split the rows of a hot key.
    """
    return rows.join(written(stats, "key-statistics"), list(keys), "left")


def sample_std(values: Sequence[Column]) -> Column:
    """Sample standard deviation across a fixed list of columns (n - 1)."""
    n = len(values)
    mean = sum(values[1:], values[0]) / F.lit(float(n))
    sq = [(v - mean) * (v - mean) for v in values]
    return F.sqrt(sum(sq[1:], sq[0]) / F.lit(float(n - 1)))
