"""Salary quantiles of any run of waves from stored summaries of each wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.operators.population import filter_population
from wavelens.operators.validate import validated_rows
from wavelens.plans.describe import QUANTILE_PROBS
from wavelens.plans.incremental import ingest_files, read_or_none
from wavelens.plans.population import SPEC, tables
from wavelens.session import job_path
from wavelens.sources.manifest import accepted_files
from wavelens.sources.tables import SurveyTables

TOTAL = "TOTAL"
# Values that a sketch holds per level; its rank error is then about 0.0002, and up to so many rows none.
SKETCH_SIZE = 16_384


def refresh_salary_summaries(spark: SparkSession, survey: SurveyTables, folder: str) -> DataFrame:
    """Brings the summaries in ``folder`` up to date; returns one row per wave and domain.

    A summary is the number of wage earners and a sketch of their salaries.  Only rows of waves with files
    that are not yet in the ledger are read, and only their summaries are replaced.
    """
    accepted = accepted_files(survey.files, survey.registry)
    done = read_or_none(spark, f"{folder}/ledger")
    new = accepted if done is None else accepted.join(done.select("file_name"), "file_name", "left_anti")
    # One row per wave with new files: bounded by the registry, which never grows.
    periods = [r.period for r in new.select("period").distinct().collect()]
    if periods:
        rows = filter_population(validated_rows(ingest_files(survey, accepted.where(F.col("period").isin(periods))), SPEC), SPEC)
        (rows.groupBy("wave_year", "wave_quarter", "period", "domain")
         .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("salary", F.lit(SKETCH_SIZE)).alias("salaries"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period")
         .parquet(f"{folder}/summaries"))
        new.write.mode("append").parquet(f"{folder}/ledger")
    return spark.read.parquet(f"{folder}/summaries")


def quantiles_of_spans(summaries: DataFrame, probabilities: tuple[float, ...] = QUANTILE_PROBS) -> DataFrame:
    """Quantiles per run of consecutive waves and domain, ``TOTAL`` included, from merged summaries."""
    order = Window.orderBy("wave_year", "wave_quarter", "period")
    # One row per wave.
    waves = summaries.select("wave_year", "wave_quarter", "period").distinct().select(
        "period", F.row_number().over(order).alias("wave"))
    first, last = (waves.select(F.col("period").alias(f"period_{end}"), F.col("wave").alias(end)) for end in ("from", "to"))
    spans = F.broadcast(first.join(last, F.col("from") <= F.col("to")))
    sketch = F.kll_merge_agg_double("salaries", F.lit(SKETCH_SIZE))
    merged = (summaries.join(F.broadcast(waves), "period").join(spans, F.col("wave").between(F.col("from"), F.col("to")))
              .withColumn("domain", F.explode(F.array("domain", F.lit(TOTAL))))
              .groupBy("period_from", "period_to", "domain").agg(F.sum("n").alias("n"), sketch.alias("salaries")))
    values = F.array(*(F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_double("salaries", F.lit(p)).alias("value"))
                       for p in probabilities))
    return (merged.select("period_from", "period_to", "domain", "n", F.inline(values))
            .select("period_from", "period_to", "domain", "p", "n", "value").orderBy("period_from", "period_to", "domain", "p"))


def salary_quantiles_by_span(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Salary quantiles of every run of waves; with the ``folder`` of an earlier run only new waves are read."""
    folder = folder or job_path(spark, "salary_quantiles_by_span", data_dir)
    return quantiles_of_spans(refresh_salary_summaries(spark, tables(spark, data_dir), folder))
