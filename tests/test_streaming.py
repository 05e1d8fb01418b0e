"""Links of the panel kept up to date by a stream equal those computed afresh from the rows received so far."""

import os

from pyspark.sql import functions as F

from wavelens.operators.panel import link_states, linked_interviews, links_of_states, merged_states, person_interviews
from wavelens.operators.validate import validated_rows
from wavelens.plans import population
from wavelens.sources.tables import SurveyTables
from wavelens.streaming import deliveries as live

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ANSWERS = "period string, household_id bigint, person_id bigint, employed int, job_category string, salary double"


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_steps_give_the_same_links_as_whole_interviews(spark):
    registry = spark.createDataFrame([("w1", 2025, 1), ("w2", 2025, 2), ("w3", 2025, 3)],
                                     "period string, wave_year int, wave_quarter int")
    rows = spark.createDataFrame([
        ("w1", 1, 1, 1, "2", 100.0), ("w1", 1, 1, 1, "2", 100.0), ("w2", 1, 1, 1, "2", 130.0), ("w3", 1, 1, None, None, None),
        ("w1", 1, 2, 1, "2", 100.0), ("w3", 1, 2, 1, "2", 100.0),
        ("w1", 2, 1, 1, "2", 100.0), ("w2", 2, 1, 1, "2", 100.0), ("w2", 2, 1, 1, "2", None), ("w3", 2, 1, 1, "2", 1.0),
        ("w1", None, 1, 1, "2", 1.0), ("w2", None, 1, 1, "2", 1.0)], ANSWERS)
    links = links_of_states(link_states(rows, registry))
    expected = linked_interviews(person_interviews(rows), registry)
    assert links.schema.simpleString() == expected.schema.simpleString()
    assert bag(links) == bag(expected) and links.count() == 2
    parts = [link_states(rows.where(F.col("period") == p), registry) for p in ("w3", "w1", "w2", "w1")]
    assert bag(links_of_states(merged_states(parts[0].union(parts[1]).union(parts[2]).union(parts[3])))) == bag(expected)


def test_linked_panel_after_each_arrival(spark, tmp_path):
    registry = SurveyTables.load(spark, DATA).registry
    rows = population.harmonised(spark, DATA)
    late, *others = [r.period for r in registry.orderBy("wave_year", "wave_quarter").collect()][1:]
    # A person's salary of an earlier delivery is contradicted by the last one.
    contradiction = rows.where("salary > 0 AND household_id IS NOT NULL").limit(40).withColumn("salary", F.col("salary") + 1)
    arrivals = [rows.where(F.col("period") != late), rows.where(F.col("period") == late),
                rows.where(F.col("period") == others[0]), contradiction]
    counts = []
    for i, arrival in enumerate(arrivals):
        arrival.write.partitionBy("period").parquet(f"{tmp_path}/in/rows/batch={i}")
        live.stream_link_panel(spark, f"{tmp_path}/in", registry, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        links = live.read_linked_panel(spark, f"{tmp_path}/out")
        so_far = validated_rows(live.read_stream_output(spark, f"{tmp_path}/in"))
        assert bag(links) == bag(linked_interviews(person_interviews(so_far), registry))
        counts.append(links.count())
    assert counts[0] < counts[1] == counts[2] > counts[3]
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")  # no person is held in memory between files


def test_counts_after_each_of_many_files_in_few_batches(spark, tmp_path):
    registry = spark.createDataFrame([("w1", 2025, 1), ("w2", 2025, 2)], "period string, wave_year int, wave_quarter int")
    raw = spark.createDataFrame([(f"{name}.xlsx",) for name in "aabbbcddddx"], "source_file string")
    log = [("a.xlsx", "w1", 1), ("b.xlsx", "w2", 2), ("c.xlsx", "w1", 3), ("a.xlsx", "w1", 1), ("d.xlsx", "w1", 4), ("x.xlsx", "w9", 5)]
    tables = SurveyTables({"wave_rows": raw}, None, registry)
    for part in (log[:3], log[3:]):
        entries = spark.createDataFrame(part, "file_name string, period string, day int").selectExpr(
            "file_name", "period", "timestamp_seconds(day * 86400) AS received_at", "1L AS byte_size")
        entries.repartition(len(part), "day").write.mode("append").parquet(f"{tmp_path}/landing")
        live.stream_wave_counts(spark, tables, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    arrivals = spark.read.parquet(f"{tmp_path}/out/arrivals").select("file_name", "period", "n", "n_wave", "batch")
    assert bag(arrivals) == [("a.xlsx", "w1", 2, 2, 0), ("b.xlsx", "w2", 3, 3, 0), ("c.xlsx", "w1", 1, 3, 0), ("d.xlsx", "w1", 4, 7, 1)]
    assert bag(spark.read.parquet(f"{tmp_path}/out/counts")) == [("w1", 7), ("w2", 3)]


def test_few_log_entries_are_dealt_to_few_tasks(spark, tmp_path):
    tables = SurveyTables({"wave_rows": spark.createDataFrame([("a.xlsx",)], "source_file string")}, None,
                          spark.createDataFrame([("w1", 2025, 1)], "period string, wave_year int, wave_quarter int"))
    spark.sql("SELECT 'a.xlsx' AS file_name, 'w1' AS period, now() AS received_at, 1L AS byte_size").write.parquet(f"{tmp_path}/landing")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    live.stream_wave_counts(spark, tables, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    parts = [name for name in os.listdir(f"{tmp_path}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == live.LOG_PARTITIONS < int(usual) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert bag(spark.read.parquet(f"{tmp_path}/out/counts")) == [("w1", 1)]
