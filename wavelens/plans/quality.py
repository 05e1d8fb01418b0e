"""Data-quality jobs over the survey tables: delivery checks, column mapping, audits before the
population rules, and panel coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelens.operators import panel, quality
from wavelens.operators.harmonize import match_columns, require_columns
from wavelens.plans.population import SPEC, harmonised, tables, validated
from wavelens.sources import manifest
from wavelens.sources.tables import RAW_SOURCES

# Analytic variables audited for missing values, numeric then categorical.
AUDITED = ("age", "tenure", "weekly_hours", "education", "job_category", "domain", "salary")


def check_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged delivery: format, known wave and rows actually received."""
    t = tables(spark, data_dir)
    return (manifest.file_manifest(t.files, t.registry, manifest.rows_per_file(t.sources))
            .orderBy("file_name"))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each accepted file's quarter end and its arrival, and out-of-order arrivals."""
    t = tables(spark, data_dir)
    return manifest.delivery_lag(t.files, t.registry).orderBy("received_at", "file_name")


def required_columns_map(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Which actual column of each raw source carries each required raw name (case ignored).

    Only the sources' schemas are read.  One error names every column absent from any source;
    with ``strict`` off the report shows them as not present instead.
    """
    t = tables(spark, data_dir)
    if strict:
        require_columns(t.sources, SPEC.required_raw)
    rows = []
    for source in RAW_SOURCES:
        for required, actual in match_columns(t.sources[source].columns, SPEC.required_raw).items():
            rows.append((source, required, actual, actual is not None))
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("required", T.StringType()),
                           T.StructField("matched", T.StringType()), T.StructField("present", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present raw numeric text values that cannot be read as numbers, per column."""
    return quality.unparsable_values(tables(spark, data_dir).sources["wave_rows"], SPEC)


def code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every normalised code and its validated value."""
    return quality.code_audit(harmonised(spark, data_dir), SPEC)


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and sentinel counts per analytic variable, before the population rules."""
    return quality.missingness_report(validated(spark, data_dir), AUDITED, SPEC.sentinel)


def missingness_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and sentinel counts per variable within each wave, to spot drift."""
    return (quality.missingness_report(validated(spark, data_dir), AUDITED, SPEC.sentinel, by=("period",))
            .orderBy("period", "variable"))


def uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated person keys split into exact copies and conflicting variants."""
    return quality.uniqueness_report(validated(spark, data_dir), SPEC.key)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys occurring more than once within a wave."""
    return quality.duplicate_keys(validated(spark, data_dir), SPEC.key).orderBy(*SPEC.key)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full row whose person key repeats within a wave."""
    return quality.duplicate_rows(validated(spark, data_dir), SPEC.key)


def panel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons each wave shares with the next wave of the rotating panel."""
    return panel.panel_overlap(harmonised(spark, data_dir), tables(spark, data_dir).registry)


def approx_distinct_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct households interviewed per wave (within about 1%)."""
    return panel.distinct_households(harmonised(spark, data_dir))


def exact_distinct_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct households per wave, for checking the sketch."""
    return (harmonised(spark, data_dir).filter(F.col("household_id").isNotNull())
            .groupBy("period").agg(F.countDistinct("household_id").alias("households"))
            .orderBy("period"))
