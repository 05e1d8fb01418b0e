"""Incremental batch jobs: resume an interrupted ingestion and refresh waves that received late
files, rewriting only what changed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.operators import population as pop
from wavelens.operators.validate import validated_rows
from wavelens.sources import ingest as ing
from wavelens.sources.manifest import accepted_files, rows_per_file
from wavelens.sources.tables import SurveyTables
from wavelens.spec import LABOUR_SURVEY

SPEC = LABOUR_SURVEY


# Error classes that mean a table has not been written yet: no such folder, or no data file in it.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOT_WRITTEN:
            return None
        raise


def ingest_files(tables: SurveyTables, files: DataFrame) -> DataFrame:
    """Harmonised rows of the listed deliveries; the raw rows of others are not parsed."""
    return ing.ingest_waves(tables.rows_of(files), SPEC)


def resume_ingest(spark: SparkSession, tables: SurveyTables, table: str) -> DataFrame:
    """Bring ``table`` to hold every accepted file exactly once, loading only what it lacks.

    A file is complete when the table has as many of its rows as the raw source (two scans of one
    column).  A run that died while it published its output can leave part of a file, or none
    of a period it was replacing: periods with such a file are rebuilt and replaced whole.  Absent
    files of the other periods are appended.  Once complete, a further run writes nothing.
    """
    accepted = accepted_files(tables.files, tables.registry)
    existing = read_or_none(spark, table)
    if existing is None:
        ingest_files(tables, accepted).write.partitionBy("period").mode("append").parquet(table)
        return ing.read_harmonised(spark, table, SPEC)
    stored = existing.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("stored"))
    expected = rows_per_file(tables.sources).withColumnRenamed("source_file", "file_name")
    audit = (accepted.join(expected, "file_name").join(stored, "file_name", "left")
             .fillna(0, ["stored"]).where("stored != n"))
    # One row per wave: bounded by the registry, which never grows.
    waves = audit.groupBy("period").agg(F.max(F.col("stored") > 0).alias("damaged")).collect()
    damaged = [w.period for w in waves if w.damaged]
    absent = [w.period for w in waves if not w.damaged]
    if absent:
        missing = accepted.where(F.col("period").isin(absent)).join(stored, "file_name", "left_anti")
        ingest_files(tables, missing).write.mode("append").partitionBy("period").parquet(table)
    if damaged:
        (ingest_files(tables, accepted.where(F.col("period").isin(damaged)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(table))
    return ing.read_harmonised(spark, table, SPEC)


def write_population(tables: SurveyTables, table: str, ledger: str) -> None:
    """Write the analytic population partitioned by period, and the ledger of the deliveries
    it was built from."""
    rows = pop.filter_population(validated_rows(ing.ingest_waves(tables, SPEC), SPEC), SPEC)
    rows.write.mode("overwrite").partitionBy("period").parquet(table)
    accepted_files(tables.files, tables.registry).write.mode("overwrite").parquet(ledger)


def refresh_late_wave(spark: SparkSession, tables: SurveyTables, table: str, ledger: str) -> DataFrame:
    """Recompute and replace only the period partitions that received new accepted files.

    New files are the accepted deliveries missing from the ledger of the last run; their periods
    are rebuilt from every logged file of those periods and written with dynamic partition
    overwrite, so other periods' files are not touched.  The ledger then records the new files.
    """
    accepted = accepted_files(tables.files, tables.registry)
    done = read_or_none(spark, ledger)
    new = accepted if done is None else accepted.join(done.select("file_name"), "file_name", "left_anti")
    # One row per wave with new files: bounded by the registry, which never grows.
    periods = [r["period"] for r in new.select("period").distinct().collect()]
    if periods:
        changed = ingest_files(tables, accepted.where(F.col("period").isin(periods)))
        rows = pop.filter_population(validated_rows(changed, SPEC), SPEC)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(table))
        new.write.mode("append").parquet(ledger)
    df = spark.read.parquet(table)
    return df.select(*SPEC.prepared_columns)
