"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a given number of words. Among all ways to repeat
or leave out documents, the mix takes the one closest (in relative entropy) to
taking each document once, with at most ``CAP`` copies of any. Its expected
copies are ``CAP * sigmoid(tilt * size)`` with one tilt for each source, the
solution of a convex dual found by Newton steps over all documents' sizes.
Expected copies are then rounded in order of size, so that errors cancel out
between neighbours.

All steps are DataFrame operations. Sums are taken over decimals and integers,
which do not depend on the order of rows, so reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.llm.tables import table, written

#: Most copies of one document.
CAP = 2
#: Words to take in all, as a share of all words.
TOTAL_SHARE = 1.5
#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Newton steps end when every source's words are this close to its target, relatively.
TOLERANCE = 1e-5
MAX_STEPS = 60
#: Copies are counted in these parts of one, to add them up without rounding errors.
UNIT = 1 << 20


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sources: DataFrame, total_share: float = TOTAL_SHARE, cap: float = CAP,
                     weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (source, source_size) with each source's ``target`` words.

    The total is shared by weight. No target exceeds ``cap`` times its source;
    what a source can't take goes to the others by weight. Sources that reach
    their cap are those with the least cap for their weight, so one pass over
    the sources in that order finds them.
    """
    order = "order by source asc nulls last"
    ranked = (sources.withColumn("place", F.expr(f"row_number() over ({order})"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
              .withColumn("most", F.col("source_size") * cap).withColumn("fill", F.col("most") / F.col("weight"))
              .withColumn("total", F.expr("sum(source_size) over ()") * total_share))
    # The share of one unit of weight if exactly the sources before this one are capped.
    before = "over (order by fill, place rows between unbounded preceding and 1 preceding)"
    level = ranked.withColumn("level", F.expr(
        f"(total - coalesce(sum(most) {before}, 0)) / (sum(weight) over () - coalesce(sum(weight) {before}, 0))"))
    first_free = F.expr("min(case when fill >= level then struct(fill, place, level) end) over ()")
    return (level.withColumn("free", first_free)
            .select("source", "source_size", F.when(F.col("free").isNull() | (F.col("fill") < F.col("free.level")),
                                                    F.col("most")).otherwise(F.col("free.level") * F.col("weight"))
                    .cast("double").alias("target")))


def _expected(cap: float) -> Column:
    return cap / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size")))


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(28,8)")).cast("double")


def balanced_tilts(sizes: DataFrame, targets: DataFrame, cap: float = CAP) -> DataFrame:
    """The ``tilt`` of each ``key`` at which its expected words meet its ``target``.

    ``sizes`` counts documents (``n``) by key and size. Each step is one
    distributed pass over it. ``low`` and ``high`` bracket the solution; a
    Newton step that leaves the bracket is replaced by halving it, or by a
    doubled step while it is open. Targets that are still missed after
    ``MAX_STEPS`` steps are an error.
    """
    means = sizes.groupBy("key").agg(F.expr("sum(n * size) / sum(n)").alias("mean_size"))
    unknown = F.lit(None).cast("double")
    state = written(targets.join(means, "key").select(
        "key", "target", "mean_size", F.lit(0.0).alias("tilt"), unknown.alias("low"), unknown.alias("high"),
        F.lit(1.0).alias("error")), "mix-tilts")
    for _ in range(MAX_STEPS):
        expected, size = _expected(cap), F.col("size")
        sums = (sizes.join(state, "key").groupBy("key")
                .agg(_exact_sum(F.col("n") * size * expected).alias("words"),
                     _exact_sum(F.col("n") * size * size / F.col("mean_size") * expected * (1 - expected / cap))
                     .alias("slope")))
        tilt, off = F.col("tilt"), F.col("words") - F.col("target")
        newton = tilt - off / F.greatest("slope", F.lit(1e-9))
        halved = (F.when(F.col("high").isNull(), F.greatest(tilt * 2, F.lit(1.0)))
                  .when(F.col("low").isNull(), F.least(tilt * 2, F.lit(-1.0)))
                  .otherwise((F.col("low") + F.col("high")) / 2))
        inside = ((newton > F.coalesce("low", -F.abs(tilt) * 2 - 1)) & (newton < F.coalesce("high", F.abs(tilt) * 2 + 1)))
        state = written(
            state.join(sums, "key").withColumn("error", F.abs(off) / F.col("target"))
            .withColumn("low", F.when(off < 0, tilt).otherwise(F.col("low")))
            .withColumn("high", F.when(off > 0, tilt).otherwise(F.col("high")))
            .withColumn("tilt", F.when(F.col("error") <= TOLERANCE, tilt).when(inside, newton).otherwise(halved))
            .select(state.columns), "mix-tilts")
        if (state.agg(F.max("error")).first()[0] or 0) <= TOLERANCE:
            return state
    raise RuntimeError(f"the mix has not met its targets after {MAX_STEPS} steps")


def _rounded(rates: DataFrame) -> DataFrame:
    """``rates`` with whole ``copies``: each row's step in the rounded running sum of ``rate``.

    The running sum goes through all rows by source and size. It is taken within
    the sorted parts of a written table, each of which starts from the sum of
    the parts before, so no source is held in one task.
    """
    order = ["key", "size", "doc_id"]
    parts = written(rates.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "mix-rates")
    before = (parts.groupBy("part").agg(F.sum("rate").alias("in_part"))
              .select("part", F.expr("sum(in_part) over (order by part) - in_part").alias("before")))
    return (parts.join(before, "part")
            .withColumn("upto", F.expr(f"before + {UNIT // 2} + sum(rate) over (partition by part order by "
                                       f"{', '.join(order)} rows unbounded preceding)"))
            .withColumn("copies", F.expr(f"upto div {UNIT} - (upto - rate) div {UNIT}"))
            .drop("part", "before", "upto", "rate"))


def _settled(mix: DataFrame, cap: int) -> DataFrame:
    """``mix`` after one change for each source: the copy that best mends what its words are off by."""
    off = written(mix.groupBy("key").agg((F.sum(F.col("copies") * F.col("size")) - F.first("target")).alias("off")),
                  "mix-off")
    step = -F.signum("off").cast("long")
    fits = F.when(F.col("off") > 0, F.col("copies") > 0).otherwise(F.col("copies") < cap)
    left = F.abs(F.abs("off") - F.col("size"))
    changes = written(
        mix.join(off, "key").where(fits & (left < F.abs("off"))).groupBy("key", step.alias("step"))
        .agg(F.min(F.struct(left.alias("left"), "doc_id")).alias("best"))
        .select("key", F.col("best.doc_id").alias("doc_id"), "step"), "mix-changes")
    return (mix.join(changes, ["key", "doc_id"], "left")
            .withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(cap), F.col("copies") + F.coalesce("step", F.lit(0)))))
            .drop("step"))


def mixed_copies(docs: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """``docs`` (doc_id, source, size) with ``target`` and ``copies``, the times the mix takes each row.

    ``targets`` has one row for each source with its ``target`` words; a null
    source is a source of its own. A source whose target is at or above ``cap``
    times its words is taken ``cap`` times, one without a target not at all.
    Documents without words are never taken. An empty table gives no rows. Rows
    that repeat a doc_id are rows of their own, but the last correction of a
    source by one copy may change them together.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select("doc_id", "source", F.col("size").cast("long").alias("size"), key.alias("key"))
    sizes = written(rows.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")), "mix-sizes")
    limits = sizes.groupBy("key").agg((F.sum(F.col("n") * F.col("size")) * cap).alias("most"))
    wanted = written(targets.select(key.alias("key"), "target").join(limits, "key"), "mix-targets")
    full = F.col("target") >= F.col("most") * (1 - TOLERANCE)
    tilts = balanced_tilts(sizes, wanted.where(~full & (F.col("target") > 0)).drop("most"), cap)
    plan = written(wanted.join(tilts.select("key", "mean_size", "tilt"), "key", "left")
                   .withColumn("full", full), "mix-plan")
    rate = (F.when(F.col("full"), F.lit(cap * UNIT)).when(F.col("tilt").isNull() | (F.col("size") == 0), F.lit(0))
            .otherwise(F.round(_expected(cap) * UNIT)))
    rates = rows.join(plan, "key", "left").select(
        "doc_id", "source", "size", "key", F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("size") > 0, rate).otherwise(0).cast("long").alias("rate"))
    mix = written(_rounded(rates), "mix-copies")
    return _settled(mix, cap).select("doc_id", "source", "size", "target", "copies")


def source_mix(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, text) as :func:`mixed_copies`, to the targets of :func:`weighted_targets`."""
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-docs")
    sources = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    targets = written(weighted_targets(sources), "mix-wanted")
    return (mixed_copies(sized, targets).withColumnRenamed("source", "_source")
            .join(targets.select("source", "source_size"), F.col("_source").eqNullSafe(F.col("source")), "left")
            .drop("_source"))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words that the mix takes from it."""
    return source_mix(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
