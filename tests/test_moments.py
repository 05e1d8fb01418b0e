"""Ridge models from sums against Spark's own fits and plain algebra."""

import os
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavelens.operators import regress
from wavelens.operators.moments import Moments, errors_of_models, group_moments, linear_prediction
from wavelens.plans import models
from wavelens.plans.population import population, train_population

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def fitted_elsewhere(train, rows):
    ridge = regress.LINEAR_GRID[0]
    fit = regress.fit_configs(train, [ridge], models.NUMERIC, models.CATEGORIES, models.LABEL)
    return regress.predict(fit.models[ridge.name], rows, models.CATEGORIES)


def test_sums_of_groups_make_the_model_of_their_rows(spark):
    rows = spark.createDataFrame([(g, float(x), c, 3.0 * x + (c == "a") * 5 + g, 7.0) for g in range(3) for x in range(6)
                                  for c in ("a", "b", None)], "g int, x double, c string, y double, constant double")
    parts = group_moments(rows, ["x", "constant"], ["c"], "y", ["g"])
    whole = group_moments(rows, ["x", "constant"], ["c"], "y")[()]
    assert np.allclose(reduce(Moments.__add__, parts.values()).sums, whole.sums)
    less = (whole - parts[2,]).ridge()
    assert np.allclose(less, group_moments(rows.where("g < 2"), ["x", "constant"], ["c"], "y")[()].ridge())
    assert less[2] == 0  # the constant feature
    x = np.array([[r.x, r.c == "a", r.c == "b"] for r in rows.collect()], float)
    y = np.array([r.y for r in rows.collect()])
    s = np.cov(x.T, bias=True)
    b = np.linalg.solve(s + np.diag(np.diag(s)) * 0.1 / y.std(), ((x - x.mean(0)).T @ (y - y.mean())) / len(y))
    assert np.allclose(whole.ridge()[[1, 3, 4]], b)
    predicted = np.array([r.p for r in rows.select(linear_prediction(whole.design, whole.ridge()).alias("p")).collect()])
    assert np.allclose(predicted, y.mean() + (x - x.mean(0)) @ b)
    error = errors_of_models(rows, "y", whole.design, {"all": whole.ridge(), "mean": whole.ridge([])}).collect()
    assert {r.model: (r.n, r.mae, r.rmse) for r in error} == {
        "all": (54, pytest.approx(np.abs(y - predicted).mean()), pytest.approx(((y - predicted) ** 2).mean() ** 0.5)),
        "mean": (54, pytest.approx(np.abs(y - y.mean()).mean()), pytest.approx(y.std()))}


def test_folds_and_waves_agree_with_separate_fits(spark):
    keys = ["period", "household_id", "person_id", "salary", "fold"]
    found = models.cross_validate_by_household(spark, DATA)
    folds = found.select(F.col("household_id").alias("household"), "fold").distinct()
    rows = train_population(spark, DATA).join(folds, F.col("household_id").eqNullSafe(F.col("household")))
    other = fitted_elsewhere(rows.where("fold != 1"), rows.where("fold = 1")).select(*keys, "prediction")
    mine = sorted(r.prediction for r in found.where("fold = 1").collect())
    assert mine == pytest.approx(sorted(r.prediction for r in other.collect()), rel=1e-6) and mine
    last = models.rolling_backtest(spark, DATA).collect()[-1]
    holdout = models.ridge_holdout_metrics(spark, DATA).first()
    assert last.period == "2026T1" and last.n_train == population(spark, DATA).where("wave_year = 2025").count()
    assert (last.n, last.mae, last.rmse, last.r2) == pytest.approx(tuple(holdout), rel=1e-6)


def test_every_predictor_set_and_the_gap_by_sex(spark):
    rows = {r.predictors: r for r in models.compare_predictor_sets(spark, DATA).collect()}
    assert len(rows) == 63 and rows["age+domain"].n_predictors == 2
    whole = rows["age+tenure+weekly_hours+education+job_category+domain"]
    assert (whole.mae, whole.rmse, whole.r2) == pytest.approx(tuple(models.ridge_holdout_metrics(spark, DATA).first())[1:], rel=1e-6)
    gaps = {(r.period, r.component): r.amount for r in models.wage_gap_by_sex(spark, DATA).collect()}
    means = {(r.period, r.sex): r.m for r in population(spark, DATA, extra=(("P02A02", "sex"),))
             .withColumn("sex", F.regexp_replace(F.trim("sex"), r"\.0$", "")).groupBy("period", "sex").agg(F.avg("salary").alias("m")).collect()}
    periods = {p for p, _ in gaps}
    assert len(periods) == 5 and len(gaps) == 40
    for p in periods:
        assert gaps[p, "gap"] == pytest.approx(means[p, "1"] - means[p, "2"])
        assert gaps[p, "gap"] == pytest.approx(sum(x for (q, name), x in gaps.items() if q == p and name != "gap"))
