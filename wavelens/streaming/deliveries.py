"""Streaming over the delivery log.

The log (file name, labelled wave, arrival time, size) is read as a stream of Parquet files in
a landing folder.  Deliveries are de-duplicated by file name in the query's state (one entry
per distinct file, so the state grows with deliveries, never with rows) and classified against the
static registry.  Only log entries stream: each micro-batch then reads the raw rows of its own files.

Restarts are exactly once: the de-duplication state lives in the checkpoint, and every micro-batch
writes to a folder of its own, which a replayed batch overwrites.  Running totals add a batch to the
totals that the batch before it left, so the work of a batch does not grow with the log.

A micro-batch takes all deliveries that wait, so catching up with a long log costs one pass over its rows.
``files_per_trigger`` bounds a batch where a failure must not repeat much; each batch has a fixed cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.operators import population as pop
from wavelens.operators.panel import link_states, links_of_states, merged_states
from wavelens.operators.validate import validated_rows
from wavelens.sources.ingest import harmonised_rows
from wavelens.sources.manifest import file_format, registry_periods, rows_per_file
from wavelens.sources.tables import SurveyTables
from wavelens.spec import LABOUR_SURVEY, SurveySpec

LOG_SCHEMA = "file_name string, period string, received_at timestamp, byte_size bigint"
# Partitions of the logged file names.  Each costs a task and a state file in every batch; raw rows are dealt apart.
LOG_PARTITIONS = 4
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def delivery_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log as a stream of Parquet files dropped into ``landing``, oldest first."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def classified_deliveries(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct delivery once, with its status: accepted, unknown_period or
    unsupported_format.  A file logged again later is dropped by the de-duplication state."""
    known = registry_periods(registry).select("period", "wave_year", "wave_quarter")
    fmt = file_format(F.col("file_name"))
    return (log.dropDuplicates(["file_name"])
            .join(known, "period", "left")
            .withColumn("status", F.when(fmt == "other", "unsupported_format")
                        .when(F.col("wave_year").isNull(), "unknown_period").otherwise("accepted")))


def _run(arrivals: DataFrame, write_batch, checkpoint: str, available_now: bool):
    writer = arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _finished(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


def _run_log(deliveries: DataFrame, write_batch, checkpoint: str, available_now: bool):
    """Runs a stream of log entries, which takes over the session's settings when it starts.

    Only the entries are dealt to ``LOG_PARTITIONS``: raw rows come from tables of the session itself.
    """
    conf = deliveries.sparkSession.conf
    usual = conf.get(PARTITIONS_SETTING)
    conf.set(PARTITIONS_SETTING, LOG_PARTITIONS)
    try:
        query = _run(deliveries, _held(write_batch), checkpoint, available_now)
    finally:
        conf.set(PARTITIONS_SETTING, usual)
    return _finished(query, available_now)


def _batch_rows(batch: DataFrame, tables: SurveyTables, status: str, spec: SurveySpec) -> DataFrame:
    """Harmonised rows of the batch's deliveries with ``status``; no other raw row is parsed."""
    files = batch.where(F.col("status") == status)
    tags = files.select(F.col("file_name").alias("source_file"), "period", "wave_year", "wave_quarter")
    rows = harmonised_rows(tables.rows_of(files), spec).join(tags, "source_file")
    return rows.select(*spec.harmonised_columns)


def _held(write_batch):
    """Keep a batch's few log entries in memory while ``write_batch`` uses them several times."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def _add_to_totals(added: DataFrame, key: str, out: str, batch_id: int) -> DataFrame:
    """Totals of ``n`` per ``key`` after this batch, written beside those of the batches before.

    Batches are numbered from 0 without gaps.  A replayed batch starts again from the totals before it.
    """
    spark = added.sparkSession
    if batch_id > 0:
        added = added.unionByName(spark.read.parquet(f"{out}/totals/batch={batch_id - 1}"))
    path = f"{out}/totals/batch={batch_id}"
    (added.groupBy(key).agg(F.sum("n").cast("bigint").alias("n"))
     .coalesce(1).write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def stream_ingest(spark: SparkSession, tables: SurveyTables, landing: str, out: str, checkpoint: str,
                  spec: SurveySpec = LABOUR_SURVEY, files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Harmonise the rows of every newly logged accepted file and append them under
    ``out/rows``; rows of files with an unknown wave go to ``out/quarantine``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _batch_rows(batch, tables, "accepted", spec).write.mode("overwrite") \
            .partitionBy("period").parquet(f"{out}/rows/batch={batch_id}")
        _batch_rows(batch, tables, "unknown_period", spec).drop("wave_year", "wave_quarter") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    deliveries = classified_deliveries(delivery_stream(spark, landing, files_per_trigger), tables.registry)
    return _run_log(deliveries, write_batch, checkpoint, available_now)


def read_stream_output(spark: SparkSession, out: str, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """The rows appended by :func:`stream_ingest`, in canonical column order."""
    return spark.read.parquet(f"{out}/rows").select(*spec.harmonised_columns)


def stream_wave_counts(spark: SparkSession, tables: SurveyTables, landing: str, out: str,
                       checkpoint: str, files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Running row count per wave, grown by each accepted file's rows as it arrives.

    Every micro-batch adds the counts of its own files to the totals before it, which then replace
    ``out/counts``.  ``out/arrivals`` keeps each file's rows and its wave's count after it, also for files
    that share a batch.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.where("status = 'accepted'")
        path = f"{out}/arrivals/batch={batch_id}"
        added = (rows_per_file(tables.rows_of(files).sources).withColumnRenamed("source_file", "file_name")
                 .join(files.select("file_name", "period", "received_at"), "file_name"))
        so_far = Window.partitionBy("period").orderBy("received_at", "file_name")
        arrived = added.withColumn("n_wave", F.sum("n").over(so_far))
        if batch_id > 0:
            before = spark.read.parquet(f"{out}/totals/batch={batch_id - 1}").withColumnRenamed("n", "n_before")
            arrived = (arrived.join(before, "period", "left")
                       .withColumn("n_wave", F.col("n_wave") + F.coalesce("n_before", F.lit(0))).drop("n_before"))
        arrived.coalesce(1).write.mode("overwrite").parquet(path)
        added = spark.read.parquet(path).select("period", "n")
        _add_to_totals(added, "period", out, batch_id).write.mode("overwrite").parquet(f"{out}/counts")

    deliveries = classified_deliveries(delivery_stream(spark, landing, files_per_trigger), tables.registry)
    return _run_log(deliveries, write_batch, checkpoint, available_now)


def stream_funnel(spark: SparkSession, tables: SurveyTables, landing: str, out: str, checkpoint: str,
                  spec: SurveySpec = LABOUR_SURVEY, files_per_trigger: int | None = None,
                  available_now: bool = True):
    """The population funnel maintained as files arrive.

    Every micro-batch adds one counter per first-failed step of its own files' rows to the totals
    before it; the funnel built from them then replaces ``out/funnel``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = validated_rows(_batch_rows(batch, tables, "accepted", spec), spec)
        failed = (rows.select(pop.first_failed_step(spec.rules).alias("failed_step"))
                  .groupBy("failed_step").agg(F.count(F.lit(1)).alias("n")))
        (funnel_from_step_counts(_add_to_totals(failed, "failed_step", out, batch_id), spec)
         .coalesce(1).write.mode("overwrite").parquet(f"{out}/funnel"))

    deliveries = classified_deliveries(delivery_stream(spark, landing, files_per_trigger), tables.registry)
    return _run_log(deliveries, write_batch, checkpoint, available_now)


def funnel_from_step_counts(counts: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Funnel rows from (failed_step, n) counters, failed_step 0 meaning the row passed all."""
    n_rules = len(spec.rules)
    aggs = [F.coalesce(F.sum("n"), F.lit(0)).alias("n_initial")]
    aggs += [F.coalesce(F.sum(F.when(F.col("failed_step") == s, F.col("n"))), F.lit(0)).alias(f"x{s}")
             for s in range(1, n_rules + 1)]
    one = counts.agg(*aggs)
    remaining = F.col("n_initial")
    entries = []
    for s, rule in enumerate(spec.rules, start=1):
        remaining = remaining - F.col(f"x{s}")
        entries.append(F.struct(F.lit(s).cast("int").alias("step"), F.lit(rule.name).alias("rule"),
                                F.col(f"x{s}").cast("bigint").alias("excluded"),
                                remaining.cast("bigint").alias("remaining")))
    return one.select(F.inline(F.array(*entries)), F.col("n_initial").cast("bigint").alias("n_initial"),
                      remaining.cast("bigint").alias("n_final"))


def stream_link_panel(spark: SparkSession, rows: str, registry: DataFrame, out: str, checkpoint: str,
                      spec: SurveySpec = LABOUR_SURVEY, available_now: bool = True):
    """Keep the linked interviews of the panel up to date with the rows that :func:`stream_ingest` appends.

    ``rows`` is that stream's output folder.  Every micro-batch writes what its own rows say about each person's
    steps between two waves, so a new file costs as much as its own persons, whatever came before, and nothing is
    held in memory between batches.  :func:`read_linked_panel` puts the parts together: a late file can add links on
    either side of its wave, and contradicting rows withdraw links.

    The waves of ``registry`` must stay the same for one ``out``.  Rows read twice, as after a replay of
    :func:`stream_ingest`, change nothing.
    """
    fields = spark.read.parquet(f"{rows}/rows").schema
    arrived = spark.readStream.schema(fields).option("ignoreMissingFiles", True).parquet(f"{rows}/rows")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        states = link_states(validated_rows(batch.select(*spec.harmonised_columns), spec), registry)
        states.write.mode("overwrite").parquet(f"{out}/steps/batch={batch_id}")

    return _finished(_run(arrived, write_batch, checkpoint, available_now), available_now)


def read_linked_panel(spark: SparkSession, out: str) -> DataFrame:
    """The links kept by :func:`stream_link_panel`, from the steps of all its batches."""
    return links_of_states(merged_states(spark.read.parquet(f"{out}/steps")))
