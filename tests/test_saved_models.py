"""Scoring jobs load the models they are given and train nothing."""

import math

import pytest
from pyspark.sql import functions as F

from wavelens.operators import regress
from wavelens.plans import models
from wavelens.plans.population import holdout_population, train_population


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    small = regress.ModelConfig("small_forest", "forest", num_trees=3, max_depth=3)
    fitted = regress.fit_configs(train_population(spark, sf001), [regress.LINEAR_GRID[0], small],
                                 models.NUMERIC, models.CATEGORIES, models.LABEL)
    regress.save_model(fitted.models["lr_ridge"], f"{folder}/linear")
    regress.save_model(fitted.models["small_forest"], f"{folder}/forest")
    return folder


@pytest.fixture(autouse=True)
def no_training(saved, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a scoring job trained a model")
    monkeypatch.setattr(regress, "fit_configs", refuse)


def test_scores_and_errors_agree(spark, sf001, saved):
    rows = models.score_new_wave(spark, sf001, saved).collect()
    assert len(rows) == holdout_population(spark, sf001).count() > 0
    metrics = {r.model: r for r in models.holdout_comparison(spark, sf001, saved).collect()}
    for family in models.FAMILIES:
        errors = [r.salary - r[f"prediction_{family}"] for r in rows]
        assert metrics[family].mae == pytest.approx(sum(map(abs, errors)) / len(errors))
        assert metrics[family].rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)))


def test_unseen_categories_are_scored(spark, sf001, saved):
    odd = holdout_population(spark, sf001).limit(3).withColumn("education", F.lit("a code never seen"))
    assert all(r.prediction_linear is not None and r.prediction_forest is not None
               for r in models.score_rows(odd, saved).collect())


def test_one_file_of_a_wave_is_scored_by_many_tasks(spark, sf001, saved):
    wave = holdout_population(spark, sf001).coalesce(1)
    tasks = models.score_rows(wave, saved).groupBy(F.spark_partition_id()).count().collect()
    slots = spark.sparkContext.defaultParallelism
    assert len(tasks) > slots and max(t["count"] for t in tasks) < 2 * wave.count() / slots


def test_copies_of_saved_models_predict_the_same(spark, sf001, saved):
    rows = models.saved_model_roundtrip(spark, sf001, saved).collect()
    assert sorted(r.model for r in rows) == ["forest", "linear"]
    assert all(r.n_mismatch == 0 and r.n_rows > 0 for r in rows)


def test_lowest_error_wins_and_the_earlier_on_a_tie():
    board = [dict(config=c, family=f, rmse=e, _order=i) for i, (c, f, e) in enumerate(
        [("a", "linear", 2.0), ("b", "linear", 1.0), ("c", "linear", 1.0), ("d", "forest", 5.0)])]
    assert regress.select_best(board) == {"linear": "b", "forest": "d"}
