"""Descriptive statistics as single-pass aggregates.

Each report is one aggregate (partial on the map side, merged after the shuffle), followed by an
unpivot of a handful of rows.  Quantiles are sketched by default (bounded memory per group) or
exact on request (one counter per distinct value).  Histograms and densities use every row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelens.functions.quantiles import approx_quantile, exact_quantile, quantiles


def median_by_group(df: DataFrame, group: str, value: str, exact: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Per group: rows, median and mean of ``value``; highest median first, ties by group."""
    median = exact_quantile(value, 0.5) if exact else approx_quantile(value, 0.5, accuracy)
    return (df.groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), median.alias("median"), F.avg(value).alias("mean"))
            .orderBy(F.col("median").desc(), F.col(group).asc()))


def median_by_period(df: DataFrame, value: str, period: str = "period", exact: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Per period: rows and median of ``value``, in period order."""
    median = exact_quantile(value, 0.5) if exact else approx_quantile(value, 0.5, accuracy)
    return (df.groupBy(period).agg(F.count(F.lit(1)).alias("n"), median.alias("median"))
            .orderBy(period))


SUMMARY_PROBS = (0.5, 0.25, 0.75, 0.95)


def numeric_summary(df: DataFrame, columns: Sequence[str], exact: bool = False,
                    accuracy: int = 1000) -> DataFrame:
    """Per column: non-null count, mean, median, sample std, min, max, p25, p75, p95."""
    aggs = []
    for c in columns:
        qs = quantiles(c, SUMMARY_PROBS, exact, accuracy)
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
        aggs += [q.alias(f"{c}__q{i}") for i, q in enumerate(qs)]
    one = df.agg(*aggs)
    rows = [F.struct(
        F.lit(c).alias("variable"), F.col(f"{c}__n").cast("bigint").alias("n"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__q0").cast("double").alias("median"),
        F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").cast("double").alias("min"),
        F.col(f"{c}__max").cast("double").alias("max"),
        F.col(f"{c}__q1").cast("double").alias("p25"), F.col(f"{c}__q2").cast("double").alias("p75"),
        F.col(f"{c}__q3").cast("double").alias("p95")) for c in columns]
    return one.select(F.inline(F.array(*rows)))


def quantile_table(df: DataFrame, value: str, probs: Sequence[float], by: str | None = None,
                   exact: bool = False, accuracy: int = 1000) -> DataFrame:
    """One row per (group, p): the p-quantile of ``value``."""
    qs = quantiles(value, probs, exact, accuracy)
    grouped = df.groupBy(by) if by else df.groupBy()
    agg = grouped.agg(*[q.alias(f"q{i}") for i, q in enumerate(qs)])
    entries = [F.struct(F.lit(float(p)).alias("p"), F.col(f"q{i}").cast("double").alias("value"))
               for i, p in enumerate(probs)]
    keep = [by] if by else []
    return agg.select(*keep, F.inline(F.array(*entries)))


def category_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and unrounded percentage of each category per column; NULL is a category."""
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("category"))
                      for c in columns])
    counts = (df.select(F.inline(pairs)).groupBy("variable", "category")
              .agg(F.count(F.lit(1)).alias("count")))
    # The window runs over the aggregated categories, a few rows per variable.
    total = F.sum("count").over(Window.partitionBy("variable"))
    return (counts.withColumn("pct", F.col("count") * 100.0 / total)
            .orderBy("variable", F.col("count").desc(), "category"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlations over rows complete in every column (listwise deletion), long form.

    The diagonal is 1; a pair involving a constant column, or fewer than two rows, is NULL.
    """
    complete = df.select(*columns).na.drop(subset=list(columns))
    aggs = [F.stddev_samp(c).alias(f"sd__{i}") for i, c in enumerate(columns)]
    for i in range(len(columns)):
        for j in range(i + 1, len(columns)):
            aggs.append(F.covar_samp(columns[i], columns[j]).alias(f"cov__{i}__{j}"))
    one = complete.agg(*aggs)
    entries = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if i == j:
                r = F.lit(1.0)
            else:
                a, b = min(i, j), max(i, j)
                r = F.try_divide(F.col(f"cov__{a}__{b}"), F.col(f"sd__{a}") * F.col(f"sd__{b}"))
                r = F.when((F.col(f"sd__{a}") > 0) & (F.col(f"sd__{b}") > 0), r)
            entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.cast("double").alias("r")))
    return one.select(F.inline(F.array(*entries)))


def _bin_of(v, lo: float, w: float, bins: int):
    """Bin index with lower <= v < upper for lower = lo + bin * w, the maximum in the last bin."""
    if w <= 0:
        return F.lit(0)
    guess = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    lower = F.lit(lo) + guess.cast("double") * F.lit(w)
    upper = F.lit(lo) + (guess + 1).cast("double") * F.lit(w)
    exact = F.when(v < lower, guess - 1).when(v >= upper, guess + 1).otherwise(guess)
    return F.least(F.greatest(exact, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, value: str, bins: int = 50, log: bool = False) -> DataFrame:
    """Counts of ``value`` in equal-width bins over all rows, empty bins included.

    With ``log`` the bins are equal-width in log10 over the positive values and the bounds are
    reported in original units.  The range is one small aggregate read back as two scalars.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    if log:
        v = F.log10(F.when(v > 0, v))
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    w = (hi - lo) / bins
    counts = (vals.select(_bin_of(F.col("v"), lo, w, bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    lower = F.lit(lo) + F.col("bin").cast("double") * F.lit(w)
    upper = F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w)
    if log:
        lower, upper = F.pow(F.lit(10.0), lower), F.pow(F.lit(10.0), upper)
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def density_curve(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` on an even grid from its min to its max.

    Bandwidth is Scott's rule, sample std * n^(-1/5).  Rows are first collapsed to distinct
    values with multiplicities; each distinct value then adds its kernel to the fixed grid and
    the per-point sums are partially aggregated on the map side.
    """
    v = F.col(value).cast("double")
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    n, sd, lo, hi = vals.agg(F.count("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    step = (hi - lo) / (points - 1) if n else 0.0
    grid = spark.range(points).select(
        F.col("id").cast("int").alias("point"),
        (F.lit(lo if n else None).cast("double") + F.col("id").cast("double") * F.lit(step)).alias("salary"))
    h = sd * n ** (-0.2) if (sd is not None and n) else None
    if not h:
        return grid.withColumn("density", F.lit(None).cast("double")).orderBy("point")
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("m"))
    x = F.lit(lo) + F.col("point").cast("double") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    sums = (distinct.select("v", "m", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .groupBy("point").agg(F.sum(F.col("m") * F.exp(-0.5 * z * z)).alias("k")))
    norm = n * h * math.sqrt(2.0 * math.pi)
    return (grid.join(F.broadcast(sums), "point", "left")
            .select("point", "salary", (F.coalesce(F.col("k"), F.lit(0.0)) / F.lit(norm)).alias("density"))
            .orderBy("point"))


def ranked_values(df: DataFrame, group: str, value: str, ranks: Mapping[object, Sequence[int]]) -> dict[object, list[float]]:
    """The values at the given ranks (from 1, by rising value) of each listed group, NULL being one.

    Values are counted per unit interval first.  Only the intervals that hold a wanted rank are then looked
    through, so no group is sorted as a whole.
    """
    interval = F.floor(value).alias("interval")
    up_to = Window.partitionBy(group).orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = df.groupBy(group, interval).agg(F.count("*").alias("n")).withColumn("up_to", F.sum("n").over(up_to))
    schema = df.select(F.col(group).alias("wanted")).schema.add("rank", "long")
    wanted = df.sparkSession.createDataFrame([(g, r) for g, rs in ranks.items() for r in rs], schema)
    places = (counts.join(F.broadcast(wanted), F.col(group).eqNullSafe(F.col("wanted")))
              .where("rank > up_to - n AND rank <= up_to")
              .select("wanted", "rank", F.col("interval").alias("place"), (F.col("up_to") - F.col("n")).alias("before")))
    inside = Window.partitionBy("wanted", "rank").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = (df.join(F.broadcast(places), F.col(group).eqNullSafe(F.col("wanted")) & (F.floor(value) == F.col("place")))
            .groupBy("wanted", "rank", "before", value).agg(F.count("*").alias("n"))
            .withColumn("up_to", F.col("before") + F.sum("n").over(inside)).where("rank > up_to - n AND rank <= up_to"))
    found = {(r.wanted, r["rank"]): r[value] for r in near.collect()}
    return {g: [found[g, r] for r in rs] for g, rs in ranks.items()}
