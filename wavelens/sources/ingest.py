"""Ingestion: every accepted raw wave into one typed table of person rows with provenance.

The raw rows of all sources are harmonised, joined to the accepted deliveries of the log and
written partitioned by period.  The log side is one row per delivered file; the planner
broadcasts it when its statistics are under ``spark.sql.autoBroadcastJoinThreshold`` (so a file
holding a third of all rows causes no skew) and otherwise plans a shuffle join whose skewed
partitions adaptive execution splits.  Rows of files labelled with an unknown wave are
quarantined rather than dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.operators.harmonize import harmonise_source, require_columns, tag_provenance, union_waves
from wavelens.sources.manifest import files_with_status
from wavelens.sources.tables import SurveyTables, write_parquet
from wavelens.spec import LABOUR_SURVEY, SurveySpec


def harmonised_rows(tables: SurveyTables, spec: SurveySpec = LABOUR_SURVEY,
                    extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """All raw rows of every source on the analytic schema, before provenance tagging."""
    require_columns(tables.sources, spec.required_raw)
    return union_waves([harmonise_source(df, spec, name, extra) for name, df in tables.sources.items()])


def ingest_waves(tables: SurveyTables, spec: SurveySpec = LABOUR_SURVEY,
                 extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Harmonised person rows of every accepted delivery; repeated rows stay."""
    accepted = files_with_status(tables.files, tables.registry, "accepted")
    rows = tag_provenance(harmonised_rows(tables, spec, extra), accepted, tables.registry)
    return rows.select(*spec.harmonised_columns, *[name for _, name in extra])


def quarantined_rows(tables: SurveyTables, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Rows of survey-format files labelled with a wave the registry does not know."""
    unknown = (files_with_status(tables.files, tables.registry, "unknown_period")
               .select(F.col("file_name").alias("source_file"), "period"))
    theirs = tables.rows_of(unknown.withColumnRenamed("source_file", "file_name"))
    return harmonised_rows(theirs, spec).join(unknown, "source_file").select(
        *[c for c in spec.harmonised_columns if c not in ("wave_year", "wave_quarter")])


def write_harmonised(rows: DataFrame, path: str) -> None:
    """Overwrite the harmonised table at ``path``, partitioned by period."""
    write_parquet(rows, path, partition_by=("period",))


def read_harmonised(spark, path: str, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Read a harmonised table back in canonical column order."""
    df = spark.read.parquet(path)
    return df.select(*spec.harmonised_columns, *[c for c in df.columns if c not in spec.harmonised_columns])
