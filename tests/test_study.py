"""A study goes on from its stored stages, without the raw files."""

import os

import pytest
from pyspark.sql import functions as F

from wavelens.operators.sampling import train_validation_split
from wavelens.plans import study
from wavelens.plans.population import holdout_population, train_population

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_study_resumes_without_raw_tables(spark, tmp_path, monkeypatch):
    def stop(*args):
        raise InterruptedError

    expected = train_population(spark, DATA).count(), holdout_population(spark, DATA).count()
    with monkeypatch.context() as patch:
        patch.setattr(study.describe, "describe_rows", stop)
        with pytest.raises(InterruptedError):
            study.run_study(spark, DATA, str(tmp_path))
    # The folder of raw tables does not exist for the second run.
    rows = {(r.evaluation, r.model): r for r in study.run_study(spark, f"{tmp_path}/nowhere", str(tmp_path)).collect()}
    assert rows.keys() == {(e, m) for e in ("validation", "holdout") for m in ("mean", "linear", "forest")}
    assert len({r.n_train for r in rows.values()}) == 1
    for model in ("mean", "linear", "forest"):
        validation, holdout = rows["validation", model], rows["holdout", model]
        assert (validation.n_train + validation.n, holdout.n) == expected and validation.config == holdout.config
    assert rows["holdout", "mean"].r2 <= 0 and rows["holdout", "mean"].config is None
    assert rows["holdout", "forest"].config.startswith("rf_") and rows["holdout", "forest"].mae < rows["holdout", "mean"].mae
    errors = spark.read.parquet(f"{tmp_path}/error_by_group").groupBy("model", "grouping").agg(F.sum("n").alias("n")).collect()
    assert len(errors) == 4 and {r.n for r in errors} == {expected[1]}


def test_copies_are_dealt_to_both_sides(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("x"), F.lit(None).cast("int").alias("y"))
    split = train_validation_split(rows, 0.2, 42)
    assert sorted(r.x for r in split.collect()) == sorted(r.x for r in rows.collect())
    hot = split.where("x = 7").groupBy("split").count().collect()
    assert {r.split: r["count"] / 6_668 for r in hot} == pytest.approx({"train": 0.8, "validation": 0.2}, abs=0.02)
    again = train_validation_split(rows.repartition(5), 0.2, 42)
    assert split.exceptAll(again).count() == 0
