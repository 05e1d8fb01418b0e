"""The delivery log: which logged files are survey waves we can load, and when they arrived.

A delivery is accepted when its extension is a survey format and the wave it is labelled with is
in the registry.  Repeated log entries of one file are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.spec import SURVEY_FORMATS


def file_format(name: Column) -> Column:
    """Lower-cased extension after the last '.', or 'other' when it is not a survey format."""
    ext = F.lower(F.substring_index(name, ".", -1))
    return F.when((F.instr(name, ".") > 0) & ext.isin(*SURVEY_FORMATS), ext).otherwise("other")


def registry_periods(registry: DataFrame) -> DataFrame:
    """The registry's waves.  The registry has one row per wave and never grows, so it is
    always safe to broadcast."""
    return F.broadcast(registry.select("period", "wave_year", "wave_quarter").dropDuplicates(["period"]))


def logged_files(files: DataFrame) -> DataFrame:
    """One row per distinct file name with the number of times it was logged."""
    return files.groupBy("file_name").agg(
        F.min("period").alias("period"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_logged"),
    )


def file_manifest(files: DataFrame, registry: DataFrame,
                  row_counts: DataFrame | None = None) -> DataFrame:
    """Validate every logged delivery: its format, whether its wave is known, rows received.

    ``row_counts`` holds (source_file, n) for the rows actually decoded; without it n_rows is
    omitted.
    """
    known = registry_periods(registry).select("period", F.lit(True).alias("_known"))
    fmt = file_format(F.col("file_name"))
    manifest = (
        logged_files(files)
        .join(known, "period", "left")
        .select(
            "file_name", "period", "received_at",
            fmt.alias("format"),
            F.when(fmt == "other", "unsupported_format")
            .when(F.col("_known").isNull(), "unknown_period")
            .otherwise("accepted").alias("status"),
            "n_logged",
        )
    )
    if row_counts is None:
        return manifest
    counts = row_counts.withColumnRenamed("source_file", "file_name").withColumnRenamed("n", "_n")
    return (manifest.join(counts, "file_name", "left")
            .withColumn("n_rows", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
            .drop("_n"))


def rows_per_file(sources: dict[str, DataFrame]) -> DataFrame:
    """(source_file, n): rows decoded per delivered file, over every raw source."""
    counts = [df.groupBy(F.col("source_file")).agg(F.count(F.lit(1)).alias("n"))
              for df in sources.values()]
    union = counts[0]
    for other in counts[1:]:
        union = union.unionByName(other)
    return union.groupBy("source_file").agg(F.sum("n").alias("n"))


def files_with_status(files: DataFrame, registry: DataFrame, status: str) -> DataFrame:
    return (file_manifest(files, registry)
            .filter(F.col("status") == status)
            .select("file_name", "period", "received_at"))


def accepted_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct accepted deliveries: (file_name, period, received_at)."""
    return files_with_status(files, registry, "accepted")


def delivery_lag(files: DataFrame, registry: DataFrame) -> DataFrame:
    """How long after its quarter each accepted file arrived, and whether it arrived out of order.

    A file is out of order when an accepted file of a later wave was received strictly earlier.
    The per-wave minimum arrival is computed first, so the window runs over one row per wave.
    """
    accepted = accepted_files(files, registry).join(registry_periods(registry), "period")
    year, quarter = F.col("wave_year"), F.col("wave_quarter")
    quarter_end = F.make_timestamp(
        year + (quarter == 4).cast("int"), (quarter % 4) * 3 + 1, F.lit(1),
        F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    wave_order = (year * 10 + quarter).alias("wave_order")
    first_arrival = accepted.groupBy(wave_order).agg(F.min("received_at").alias("first_received"))
    # One row per known wave (the registry never grows), so a global window is cheap here.
    later = Window.orderBy("wave_order").rangeBetween(1, Window.unboundedFollowing)
    later_first = F.broadcast(first_arrival.select(
        "wave_order", F.min("first_received").over(later).alias("later_first")))
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(quarter_end)) / 86_400_000_000.0
    return (accepted.withColumn("wave_order", year * 10 + quarter)
            .join(later_first, "wave_order")
            .select(
                "file_name", "period", "received_at",
                lag.alias("lag_days"),
                F.coalesce(F.col("later_first") < F.col("received_at"), F.lit(False))
                .alias("out_of_order")))
