"""The harmonised table that all jobs of a session read.

Raw files are parsed once.  The result is stored by wave in the shared folder, so a job on one wave
reads that wave's rows and its own columns, already typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.operators.harmonize import match_columns
from wavelens.session import job_path
from wavelens.sources.ingest import ingest_waves
from wavelens.sources.tables import RAW_SOURCES, SurveyTables
from wavelens.spec import LABOUR_SURVEY

# Raw columns kept beside the analytic ones, where all sources have them.
KEPT = (("MUNICIPIO", "municipality"), ("DEPTO", "department"), ("P02A02", "sex"))
PARTITIONS = ("wave_year", "period")
_stored: dict[tuple, DataFrame] = {}


def files_version(spark: SparkSession, data_dir: str) -> tuple:
    """A digest of names, sizes and times of the files behind the table, from their listing alone."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in (*RAW_SOURCES, "wave_files", "wave_registry")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(digest)).first())


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised rows of every accepted delivery in ``data_dir``, stored by ``PARTITIONS``.

    The first call of a session parses the raw files, and so does the first after they changed.  Each
    version has a folder of its own: results of earlier calls stay readable.
    """
    key = spark.sparkContext.applicationId, data_dir, files_version(spark, data_dir)
    if key not in _stored:
        tables = SurveyTables.load(spark, data_dir)
        kept = [(raw, name) for raw, name in KEPT
                if all(match_columns(df.columns, [raw])[raw] for df in tables.sources.values())]
        rows = ingest_waves(tables, LABOUR_SURVEY, kept)
        path = f"{job_path(spark, 'stored_rows', data_dir)}/rows"
        rows.write.partitionBy(*PARTITIONS).parquet(path)
        _stored[key] = spark.read.schema(rows.schema).parquet(path)
    return _stored[key]
