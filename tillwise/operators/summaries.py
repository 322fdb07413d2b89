"""Distribution summaries: exact quantiles, profiles (describe) and histograms.

All work runs on Spark.  Exact quantiles never gather a group's rows: values
are first counted per (group, value) with a map-side partial aggregate, and the
ranks come from running sums over ranges of those distinct values, many to a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import run_folder

QUARTILES = (0.25, 0.5, 0.75)
#: Ranges that a group's distinct values are cut into; each is ranked on its own.
VALUE_RANGES = 32


def value_counts(long_df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """(groups..., value, n) for the non-null values of each group."""
    return long_df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))


def _written(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back; unlike a checkpoint, this computes it only once."""
    path = run_folder(df.sparkSession, "summaries")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_sums(counts: DataFrame, groups: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """For each column of ``sums``, ``<name>_end``, its sum up to the row's value, and ``<name>_total``, per group.

    ``counts`` holds one row per distinct (group, value).  Approximate
    quantiles of the distinct values cut each group into ``VALUE_RANGES`` ranges of similar size.  The
    running sum of the ranges' totals tells where each one starts, so no task sorts a whole group.  Where the
    cuts fall doesn't change the result, but all uses must see the same ones, so they are written first.
    """
    shares = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    cuts = _written(counts.groupBy(*groups).agg(F.percentile_approx(value, shares).alias("_cuts")))
    place = F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))
    ranged = counts.join(cuts, list(groups)).withColumn("_range", place).drop("_cuts")
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(*groups, "_range")
        .agg(*[F.sum(s).alias(f"_{s}") for s in sums])
        .withColumns({f"_{s}_before": F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)) for s in sums})
        .withColumns({f"{s}_total": F.sum(f"_{s}").over(Window.partitionBy(*groups)) for s in sums})
    )
    ordered = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.join(starts.drop(*[f"_{s}" for s in sums]), [*groups, "_range"])
    ends = {f"{s}_end": F.col(f"_{s}_before") + F.sum(s).over(ordered) for s in sums}
    return placed.withColumns(ends).drop("_range", *[f"_{s}_before" for s in sums])


def quantiles_from_counts(counts: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles at 0-based position p x (count - 1), per group.

    ``counts`` holds one row per distinct (group, value) with its multiplicity
    ``n``.  A running sum in value order gives each distinct value its rank
    interval; the value at a rank is the one whose interval holds it.
    """
    ranked = running_sums(counts, groups, value, ["n"]).withColumn("rank_start", F.col("n_end") - F.col("n"))
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n_total") - F.lit(1)).cast("double")
        for side, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("rank_start") <= r) & (r < F.col("n_end"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_q{i}_{side}"))
        aggs.append(F.max(pos).alias(f"_q{i}_pos"))
    picked = ranked.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups]
    for i, _ in enumerate(probs):
        lo, hi, pos = F.col(f"_q{i}_lo"), F.col(f"_q{i}_hi"), F.col(f"_q{i}_pos")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(f"q{i}"))
    return picked.select(*out)


def profile(long_df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """count, mean, std (n - 1), min, quantiles ``q0..`` and max of ``value`` per group.

    One pass over the rows builds the distinct-value counts; every statistic
    is then computed from that (much smaller) table, which is written once
    for its several uses.  Groups whose values are
    all NULL are absent; callers that must list them join from their key list.
    """
    counts = _written(value_counts(long_df, groups, value))
    v, n = F.col(value).cast("double"), F.col("n")
    moments = counts.groupBy(*groups).agg(
        F.sum(n).alias("count"),
        (F.sum(v * n) / F.sum(n)).alias("mean"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    )
    spread = (
        counts.join(moments.select(*groups, "mean", "count"), list(groups))
        .groupBy(*groups)
        .agg(
            F.when(
                F.first("count") >= 2,
                F.sqrt(F.sum(n * (v - F.col("mean")) * (v - F.col("mean"))) / (F.first("count") - F.lit(1))),
            ).alias("std")
        )
    )
    quant = quantiles_from_counts(counts.withColumn(value, v), groups, value, probs)
    return moments.join(spread, list(groups)).join(quant, list(groups))


def distribution_shift(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How each numeric column differs between two tables: one row per column that has a value in either.

    Returns ``column``, ``left_n``, ``right_n``, ``left_mean``, ``right_mean`` and ``distance``, the exact two-sample
    Kolmogorov-Smirnov distance: the largest difference between the shares of values up to any number.  Null
    and NaN cells are no values; a figure that lacks values is null.
    """
    sides = left.select(F.lit(1).alias("_left"), *columns).unionByName(right.select(F.lit(0).alias("_left"), *columns))
    cells = sides.unpivot(["_left"], list(columns), "column", "x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    counts = cells.groupBy("column", "x").agg(F.sum("_left").alias("left"), F.sum(1 - F.col("_left")).alias("right"))
    running = running_sums(_written(counts), ["column"], "x", ["left", "right"])
    share = {s: F.try_divide(F.col(f"{s}_end"), F.col(f"{s}_total")) for s in ("left", "right")}
    return running.groupBy("column").agg(
        F.max("left_total").alias("left_n"),
        F.max("right_total").alias("right_n"),
        F.try_divide(F.sum(F.col("x") * F.col("left")), F.max("left_total")).alias("left_mean"),
        F.try_divide(F.sum(F.col("x") * F.col("right")), F.max("right_total")).alias("right_mean"),
        F.max(F.abs(share["left"] - share["right"])).alias("distance"),
    )


def bin_edge(i, lo, hi, n_bins: int):
    """Edge i of ``n_bins`` equal bins on [lo, hi]: i x step + lo, the last edge exactly hi."""
    step = (hi - lo) / F.lit(float(n_bins))
    return F.when(i == F.lit(n_bins), hi).otherwise(i.cast("double") * step + lo)


def bin_index(x, lo, hi, n_bins: int):
    """Bin of x in [lo, hi]: lo-edge inclusive, the last bin also holds hi.

    Starts from the scaled position and moves one bin when rounding put x on
    the wrong side of an edge, so that edge values land where the edges say.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / (hi - lo) * F.lit(float(n_bins))), F.lit(0)), F.lit(n_bins - 1))
    return (
        F.when(x < bin_edge(guess, lo, hi, n_bins), guess - 1)
        .when((guess < n_bins - 1) & (x >= bin_edge(guess + 1, lo, hi, n_bins)), guess + 1)
        .otherwise(guess)
        .cast("int")
    )


def histogram(
    values: DataFrame,
    groups: Sequence[str],
    x: str,
    bounds: DataFrame,
    n_bins: int,
) -> DataFrame:
    """Equal-width histogram per group with count and density, empty bins included.

    ``bounds`` has one row per group with ``lo`` and ``hi``; values outside
    [lo, hi] are dropped.  density = count / (values in range x bin width), NULL
    when a group has no value in range.  The output has n_bins rows per row of
    ``bounds``: the bin grid is generated from ``bounds`` (one row per group,
    so its size does not grow with the data) and joined to the counts.
    """
    spark: SparkSession = values.sparkSession
    keyed = values.join(F.broadcast(bounds), list(groups)).where(
        (F.col(x) >= F.col("lo")) & (F.col(x) <= F.col("hi"))
    )
    counted = (
        keyed.withColumn("bin", bin_index(F.col(x), F.col("lo"), F.col("hi"), n_bins))
        .groupBy(*groups, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    grid = bounds.crossJoin(F.broadcast(bins)).select(
        *groups,
        "bin",
        bin_edge(F.col("bin"), F.col("lo"), F.col("hi"), n_bins).alias("lo_edge"),
        bin_edge(F.col("bin") + 1, F.col("lo"), F.col("hi"), n_bins).alias("hi_edge"),
        ((F.col("hi") - F.col("lo")) / F.lit(float(n_bins))).alias("width"),
    )
    per_group = Window.partitionBy(*groups)
    return (
        grid.join(counted, [*groups, "bin"], "left")
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
        .withColumn("in_range", F.sum("count").over(per_group))
        .select(
            *groups,
            "bin",
            F.col("lo_edge").alias("lo"),
            F.col("hi_edge").alias("hi"),
            "count",
            F.try_divide(F.col("count").cast("double"), F.col("in_range") * F.col("width")).alias("density"),
        )
    )


def fixed_bounds(spark: SparkSession, group_rows: Sequence[tuple], group_names: Sequence[str], lo: float, hi: float) -> DataFrame:
    """A bounds table giving every listed group the same range."""
    schema = T.StructType(
        [T.StructField(g, T.StringType()) for g in group_names]
        + [T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())]
    )
    return spark.createDataFrame([(*row, float(lo), float(hi)) for row in group_rows], schema)


def observed_bounds(values: DataFrame, groups: Sequence[str], x: str) -> DataFrame:
    """Per-group [min, max] of the non-null values, widened by 0.5 each way when min = max."""
    return (
        values.where(F.col(x).isNotNull())
        .groupBy(*groups)
        .agg(F.min(x).cast("double").alias("lo"), F.max(x).cast("double").alias("hi"))
        .select(
            *groups,
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    )
