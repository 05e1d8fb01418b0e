"""Ingestion and population jobs: harmonised waves, validated rows and the analytic population.

The stages are lazy DataFrames over the stored tables, so each job scans only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.operators import population as pop
from wavelens.operators.validate import validated_rows
from wavelens.session import job_path
from wavelens.sources import ingest as ing
from wavelens.sources.store import KEPT, stored_rows
from wavelens.sources.tables import SurveyTables, write_parquet
from wavelens.spec import LABOUR_SURVEY

SPEC = LABOUR_SURVEY
# Raw municipality code carried next to the analytic columns where a job needs it.
MUNICIPALITY = (("MUNICIPIO", "municipality"),)
TRAIN_YEAR = 2025
HOLDOUT_PERIOD = "2026T1"


def tables(spark: SparkSession, data_dir: str, with_labels: bool = False) -> SurveyTables:
    return SurveyTables.load(spark, data_dir, with_labels)


def harmonised(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Harmonised rows of every accepted delivery, from the session's stored table.

    Raw columns that the stored table lacks are parsed from the raw files.
    """
    names = [name for _, name in extra]
    stored = stored_rows(spark, data_dir)
    if set(extra) <= set(KEPT) and set(names) <= set(stored.columns):
        return stored.select(*SPEC.harmonised_columns, *names)
    return ing.ingest_waves(tables(spark, data_dir), SPEC, extra)


def validated(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Harmonised rows with tenure and validated codes, before the population rules."""
    return validated_rows(harmonised(spark, data_dir, extra), SPEC)


def population(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """The analytic population of wage earners over every wave."""
    return pop.filter_population(validated(spark, data_dir, extra), SPEC)


def train_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2025 population: rows of the training year."""
    return population(spark, data_dir).filter(F.col("wave_year") == TRAIN_YEAR)


def holdout_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2026T1 population: rows of the later holdout wave."""
    return population(spark, data_dir).filter(F.col("period") == HOLDOUT_PERIOD)


def written(spark: SparkSession, df: DataFrame, job: str, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` under the job's shared folder and read it back.

    Used before operators that pass over their input more than once: later passes scan the
    written columns instead of re-deriving them from the raw files, and a lost executor
    recomputes from the written table.
    """
    path = f"{job_path(spark, job, data_dir)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_waves(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Harmonise every accepted raw wave file into one typed table with provenance.

    Writes the table partitioned by period (overwriting) and a quarantine of rows whose file is
    labelled with an unknown wave, then returns the written table.
    """
    out = out or job_path(spark, "harmonised", data_dir)
    t = tables(spark, data_dir)
    ing.write_harmonised(ing.ingest_waves(t, SPEC), f"{out}/rows")
    write_parquet(ing.quarantined_rows(t, SPEC), f"{out}/quarantine")
    return ing.read_harmonised(spark, f"{out}/rows", SPEC)


def rows_per_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised rows per wave; waves without rows do not appear."""
    return (harmonised(spark, data_dir).groupBy("period")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("period"))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows excluded and remaining after each ordered population rule."""
    return pop.filter_funnel(validated(spark, data_dir), SPEC).orderBy("step")


def funnel_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter funnel computed separately for each wave."""
    return pop.filter_funnel(validated(spark, data_dir), SPEC, by=("period",)).orderBy("period", "step")


def excluded_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every row left out of the population with its first failing rule, written as a
    quarantine table and returned from it."""
    out = out or job_path(spark, "excluded_rows", data_dir)
    write_parquet(pop.excluded_rows(validated(spark, data_dir), SPEC), out)
    return spark.read.parquet(out)


def prepare_population(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type, validate and filter the harmonised rows to the analytic population.

    The validated rows are written once; the missingness, key-uniqueness and funnel reports are
    computed from them before filtering, and the 2025 and 2026T1 populations are written as
    separate datasets (each run overwrites).  Returns the population of every wave.
    """
    from wavelens.operators import quality

    out = out or job_path(spark, "prepare_population", data_dir)
    write_parquet(validated(spark, data_dir), f"{out}/validated")
    rows = spark.read.parquet(f"{out}/validated")
    audited = ("age", "tenure", "weekly_hours", "education", "job_category", "domain", "salary")
    write_parquet(quality.missingness_report(rows, audited, SPEC.sentinel), f"{out}/missingness")
    write_parquet(quality.uniqueness_report(rows, SPEC.key), f"{out}/uniqueness")
    write_parquet(pop.filter_funnel(rows, SPEC), f"{out}/funnel")
    kept = pop.filter_population(rows, SPEC)
    write_parquet(kept.filter(F.col("wave_year") == TRAIN_YEAR), f"{out}/population_{TRAIN_YEAR}")
    write_parquet(kept.filter(F.col("period") == HOLDOUT_PERIOD), f"{out}/population_{HOLDOUT_PERIOD}")
    return kept
