"""Jobs that weight or compare waves: calibrated panel weights, and changes of the mean wage beyond chance."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.operators.weights import raking_factors
from wavelens.plans.population import population, tables, validated
from wavelens.session import job_path
from wavelens.sources.tables import write_parquet

TOTAL = "TOTAL"
# Ages at which a group begins.
AGE_GROUPS = (15, 25, 45, 65)
NORMAL_95 = 1.96


def consecutive_waves(registry: DataFrame) -> DataFrame:
    """Pairs (period_from, period_to) of the registry, which never grows."""
    waves = registry.select("wave_year", "wave_quarter", "period").dropDuplicates(["period"])
    after = F.lead("period").over(Window.orderBy("wave_year", "wave_quarter", "period"))
    return F.broadcast(waves.select(F.col("period").alias("period_from"), after.alias("period_to")).where("period_to IS NOT NULL"))


def calibrate_panel_weights(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Persons interviewed again in the next wave, with weights that restore the earlier wave's totals.

    Totals are those of domains, age groups and employment.  Weights are added up per combination of the three;
    factors come from these few sums.  Pairs of waves that no factors can fit are written to
    ``out/uncalibrated``, and their persons have no calibrated weight.
    """
    out = out or job_path(spark, "calibrate_panel_weights", data_dir)
    age_group = F.when(F.col("age").isNotNull(), sum(((F.col("age") >= a).cast("int") for a in AGE_GROUPS), F.lit(0)))
    traits = ["domain", "age_group", "works"]
    rows = (validated(spark, data_dir).where("weight > 0")
            .withColumns({"age_group": age_group, "works": F.coalesce(F.col("employed") == 1, F.lit(False))}))
    earlier = rows.withColumnRenamed("period", "period_from").join(consecutive_waves(tables(spark, data_dir).registry), "period_from")
    later = rows.select(F.col("period").alias("period_to"), "household_id", "person_id").distinct()
    kept = earlier.join(later, ["period_to", "household_id", "person_id"], "left_semi").select(
        "period_from", "period_to", "household_id", "person_id", "weight", *traits)
    write_parquet(kept, f"{out}/retained")
    kept = spark.read.parquet(f"{out}/retained")

    cells: dict = defaultdict(dict)
    for r in kept.groupBy("period_from", *traits).agg(F.sum("weight").alias("sum")).collect():
        cells[r.period_from][tuple(r[t] for t in traits)] = r["sum"]
    totals: dict = defaultdict(lambda: tuple(defaultdict(float) for _ in traits))
    for r in earlier.groupBy("period_from", *traits).agg(F.sum("weight").alias("sum")).collect():
        for sums, trait in zip(totals[r.period_from], traits, strict=True):
            sums[r[trait]] += r["sum"]
    factors = {period: raking_factors(cells[period], totals[period]) for period in cells}
    spark.createDataFrame([(p,) for p, found in factors.items() if found is None], "period_from string").write.mode(
        "overwrite").parquet(f"{out}/uncalibrated")
    table = spark.createDataFrame([(p, *cell, factor) for p, found in factors.items() for cell, factor in (found or {}).items()],
                                  "period string, d string, a int, w boolean, factor double")
    fits = ((F.col("period_from") == F.col("period")) & F.col("domain").eqNullSafe(F.col("d"))
            & F.col("age_group").eqNullSafe(F.col("a")) & (F.col("works") == F.col("w")))
    return (kept.join(F.broadcast(table), fits, "left")
            .select("period_from", "period_to", "household_id", "person_id", "weight",
                    (F.col("weight") * F.col("factor")).alias("calibrated_weight")))


def wage_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the weighted mean salary between consecutive waves, with its standard error.

    Households are drawn, not persons, and many are in both waves.  So each household's share in the change is
    added up over both waves first; the spread of these shares gives the error.
    """
    group = ["period", "domain"]
    weighted = F.col("weight") * F.col("salary")
    households = (population(spark, data_dir).where("weight > 0")
                  .withColumn("domain", F.explode(F.array("domain", F.lit(TOTAL)))).groupBy(*group, "household_id")
                  .agg(F.sum("weight").alias("w"), F.sum(weighted).alias("ws")))
    # One row per wave and domain.
    means = households.groupBy(*group).agg(F.sum("w").alias("total"), (F.sum("ws") / F.sum("w")).alias("mean"))
    waves = consecutive_waves(tables(spark, data_dir).registry)
    ends = [means.select(F.col("period").alias(f"period_{end}"), "domain", F.col("mean").alias(f"mean_{end}")) for end in ("from", "to")]
    pairs = waves.join(ends[0], "period_from").join(ends[1], ["period_to", "domain"])
    share = households.join(F.broadcast(means), group).withColumn("u", (F.col("ws") - F.col("mean") * F.col("w")) / F.col("total"))
    sides = [share.withColumnRenamed("period", f"period_{end}").join(waves, f"period_{end}")
             .select("period_from", "domain", "household_id", (F.col("u") * sign).alias("u")) for end, sign in (("from", -1), ("to", 1))]
    spread = (sides[0].unionByName(sides[1]).groupBy("period_from", "domain", "household_id").agg(F.sum("u").alias("u"))
              .groupBy("period_from", "domain").agg(F.count("*").alias("households"), F.sum(F.col("u") * F.col("u")).alias("squares")))
    n, change = F.col("households"), F.col("mean_to") - F.col("mean_from")
    error = F.when(n > 1, F.sqrt(n / (n - 1) * F.col("squares")))
    return (spread.join(F.broadcast(pairs), ["period_from", "domain"])
            .withColumns({"change": change, "standard_error": error})
            .withColumns({"ci_low": F.col("change") - NORMAL_95 * F.col("standard_error"),
                          "ci_high": F.col("change") + NORMAL_95 * F.col("standard_error")})
            .select("period_from", "period_to", "domain", "households", "mean_from", "mean_to", "change", "standard_error",
                    "ci_low", "ci_high", ((F.col("ci_low") > 0) | (F.col("ci_high") < 0)).alias("significant"))
            .orderBy("period_from", "domain"))
