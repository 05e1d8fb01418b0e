"""Reading the survey's stored tables.

A survey data folder holds one Parquet dataset per table:

* ``wave_rows`` / ``wave_rows_next``: raw person rows as decoded from the delivered files, one
  source per file layout (spreadsheet exports as text, statistics-package files typed);
* ``wave_files``: the delivery log (file name, labelled wave, arrival time, size);
* ``wave_registry``: the known waves with calendar year and quarter;
* ``code_labels``: the data dictionary of valid codes and their labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SOURCES = ("wave_rows", "wave_rows_next")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored Parquet table; filters and projections are pushed into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  dynamic: bool = False) -> None:
    """Write ``df`` as Parquet, overwriting (only the written partitions when ``dynamic``)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


@dataclass(frozen=True)
class SurveyTables:
    """Lazy handles on the tables of one survey data folder."""

    sources: dict[str, DataFrame]
    files: DataFrame
    registry: DataFrame
    labels: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, with_labels: bool = False) -> SurveyTables:
        return cls(
            sources={name: read_table(spark, data_dir, name) for name in RAW_SOURCES},
            files=read_table(spark, data_dir, "wave_files"),
            registry=read_table(spark, data_dir, "wave_registry"),
            labels=read_table(spark, data_dir, "code_labels") if with_labels else None,
        )

    def with_files(self, files: DataFrame) -> SurveyTables:
        return SurveyTables(self.sources, files, self.registry, self.labels)

    def rows_of(self, files: DataFrame) -> SurveyTables:
        """The same tables with the raw rows of the listed deliveries (file_name) only, so that no
        other row is parsed.

        Rows of one file are stored together.  The smallest and largest name go into the scan as
        a filter, which skips the row groups outside them; the semi-join then picks the exact files.
        """
        span = files.agg(F.min("file_name").alias("low"), F.max("file_name").alias("high")).first()
        names = files.select(F.col("file_name").alias("source_file")).distinct()
        picked = {name: df.where(F.col("source_file").between(span.low, span.high))
                  .join(names, "source_file", "left_semi") for name, df in self.sources.items()}
        return SurveyTables(picked, self.files, self.registry, self.labels)
