"""Reports that watch the survey between waves: departments, quarantined files, panel attrition and
drift of the model's variables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelens.functions.parse import normalize_code
from wavelens.operators import stats
from wavelens.plans.describe import CATEGORIES, NUMERIC
from wavelens.plans.population import HOLDOUT_PERIOD, SPEC, TRAIN_YEAR, population, tables, validated
from wavelens.sources.ingest import quarantined_rows
from wavelens.sources.manifest import files_with_status


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median salary of wage earners per two-digit department code, with its label."""
    code = normalize_code(F.col("department"), T.StringType())
    pop = population(spark, data_dir, extra=(("DEPTO", "department"),)).withColumn(
        "department", F.when(F.length(code) == 1, F.concat(F.lit("0"), code)).otherwise(code))
    labels = F.broadcast(tables(spark, data_dir, with_labels=True).labels.filter("variable = 'DEPTO'")
                         .groupBy(F.col("code").alias("department")).agg(F.min("label").alias("label")))
    return (pop.groupBy("department").agg(F.count("*").alias("n"), stats.exact_quantile("salary", 0.5).alias("median"))
            .join(labels, "department", "left").select("department", "label", "n", "median").orderBy("department"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and distinct households of each wave that the registry does not know."""
    t = tables(spark, data_dir)
    files = (files_with_status(t.files, t.registry, "unknown_period").groupBy("period")
             .agg(F.countDistinct("file_name").alias("n_files")))
    rows = quarantined_rows(t, SPEC).groupBy("period").agg(
        F.count("*").alias("n_rows"), F.countDistinct("household_id").alias("n_households"))
    return files.join(rows, "period", "left").na.fill(0).orderBy("period")


def household_panel_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each wave's households without any row in the next wave, per survey domain.

    A household counts for the domain that most of its rows have, the lowest on a tie.
    """
    registry = tables(spark, data_dir).registry.select("period", "wave_year", "wave_quarter").distinct()
    pairs = F.broadcast(registry.select(
        F.col("period").alias("period_from"),
        F.lead("period").over(Window.orderBy("wave_year", "wave_quarter", "period")).alias("period_to"))
        .where("period_to IS NOT NULL"))
    domains = ("1", "2", "3")
    counts = [F.count_if(F.col("domain") == d) for d in domains]
    households = (validated(spark, data_dir).where("household_id IS NOT NULL").groupBy("period", "household_id")
                  .agg(*(c.alias(f"n{d}") for c, d in zip(counts, domains, strict=True))))
    most = F.greatest(*(F.col(f"n{d}") for d in domains))
    domain = F.when(most == 0, F.lit(SPEC.sentinel))
    for d in domains:
        domain = domain.when(F.col(f"n{d}") == most, F.lit(d))
    current = (households.withColumn("domain", domain).withColumnRenamed("period", "period_from")
               .join(pairs, "period_from"))
    later = households.select(F.col("period").alias("period_to"), "household_id", F.lit(True).alias("stayed"))
    return (current.join(later, ["period_to", "household_id"], "left")
            .groupBy("period_from", "period_to", "domain")
            .agg(F.count("*").alias("households"), F.count_if(F.col("stayed").isNull()).alias("dropped"))
            .withColumn("dropout_share", F.col("dropped") / F.col("households"))
            .orderBy("period_from", "domain"))


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the 2025 and 2026T1 distributions of each model variable, from 0 to 1.

    For numbers, the largest gap between the two cumulative shares; for categories, half the summed
    gaps of the shares.  Rows are counted per value first, so a variable's sums run over its
    distinct values.
    """
    old, new = F.col("wave_year") == TRAIN_YEAR, F.col("period") == HOLDOUT_PERIOD
    rows = population(spark, data_dir).where(old | new)
    columns = [F.struct(F.lit(c).alias("variable"), F.lit(c in NUMERIC).alias("ordered"),
                        (F.col(c).cast("double") if c in NUMERIC else F.lit(None)).alias("number"),
                        (F.lit(None) if c in NUMERIC else F.col(c)).cast("string").alias("category"))
               for c in NUMERIC + CATEGORIES]
    counts = (rows.select(old.alias("old"), new.alias("new"), F.explode(F.array(*columns)).alias("v"))
              .groupBy("v.variable", "v.ordered", "v.number", "v.category")
              .agg(F.count_if("old").alias("a"), F.count_if("new").alias("b")))
    whole = Window.partitionBy("variable")
    up_to = whole.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def gap(window: Window | None):
        shares = [(F.sum(c).over(window) if window else F.col(c)) / F.nullif(F.sum(c).over(whole), F.lit(0)) for c in "ab"]
        return F.abs(reduce(lambda x, y: x - y, shares))

    distances = (counts.select("variable", "ordered", gap(up_to).alias("cumulative"), gap(None).alias("single"))
                 .groupBy("variable").agg(F.when(F.first("ordered"), F.max("cumulative"))
                                          .otherwise(F.sum("single") / 2).alias("distance")))
    variables = spark.createDataFrame([(c,) for c in NUMERIC + CATEGORIES], "variable string")
    return F.broadcast(variables).join(distances, "variable", "left").orderBy("variable")
