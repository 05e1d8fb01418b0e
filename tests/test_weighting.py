"""Calibrated weights meet their totals; quantiles of spans against sorted salaries."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wavelens.operators.weights import raking_factors
from wavelens.plans import summaries, weighting
from wavelens.plans.population import population, tables, validated

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_factors_meet_all_totals():
    cells = {("a", 1): 10.0, ("a", 2): 5.0, ("b", 1): 2.0, ("b", None): 8.0}
    found = raking_factors(cells, [{"a": 40.0, "b": 20.0, "gone": 15.0}, {1: 40.0, 2: 15.0, None: 20.0}])
    sums = defaultdict(float)
    for cell, weight in cells.items():
        for v, name in enumerate(cell):
            sums[v, name] += weight * found[cell]
    # "gone" has no cell: the others share its 15 in proportion.
    assert sums == pytest.approx({(0, "a"): 50, (0, "b"): 25, (1, 1): 40, (1, 2): 15, (1, None): 20})
    assert found["a", 1] / found["a", 2] != pytest.approx(1)
    assert raking_factors({("a", 1): 1.0, ("b", 2): 1.0}, [{"a": 1.0, "b": 3.0}, {1: 2.0, 2: 2.0}]) is None


def test_calibrated_weights_stand_for_the_earlier_wave(spark, tmp_path):
    rows = weighting.calibrate_panel_weights(spark, DATA, str(tmp_path)).where("calibrated_weight IS NOT NULL")
    mine = {r.period_from: r.w for r in rows.groupBy("period_from").agg(F.sum("calibrated_weight").alias("w")).collect()}
    whole = {r.period: r.w for r in validated(spark, DATA).where("weight > 0").groupBy("period").agg(F.sum("weight").alias("w")).collect()}
    failed = {r.period_from for r in spark.read.parquet(f"{tmp_path}/uncalibrated").collect()}
    assert mine and mine == pytest.approx({p: whole[p] for p in mine}, rel=1e-6)
    assert not failed & mine.keys() and failed | mine.keys() == whole.keys() - {"2026T1"}
    domains = {(r.period, r.domain): r.w for r in validated(spark, DATA).where("weight > 0").groupBy("period", "domain")
               .agg(F.sum("weight").alias("w")).collect()}
    kept = spark.read.parquet(f"{tmp_path}/retained").select("period_from", "household_id", "person_id", "domain", "weight").distinct()
    joined = rows.join(kept, ["period_from", "household_id", "person_id", "weight"])
    for r in joined.groupBy("period_from", "domain").agg(F.sum("calibrated_weight").alias("w")).collect():
        assert r.w == pytest.approx(domains[r.period_from, r.domain], rel=0.02)  # persons with conflicting rows count twice here


def test_quantiles_of_spans_from_stored_summaries(spark, tmp_path):
    salaries = defaultdict(list)
    for r in population(spark, DATA).select("period", "domain", "salary").collect():
        for domain in (r.domain, "TOTAL"):
            salaries[r.period, domain].append(r.salary)
    survey = tables(spark, DATA)
    early = survey.with_files(survey.files.where("period < '2025T4'"))
    summaries.refresh_salary_summaries(spark, early, str(tmp_path))
    before = {p.name: p.stat().st_mtime_ns for p in tmp_path.glob("summaries/period=*/*.parquet")}
    found = summaries.salary_quantiles_by_span(spark, DATA, str(tmp_path)).collect()
    after = {p.name: p.stat().st_mtime_ns for p in tmp_path.glob("summaries/period=*/*.parquet")}
    assert before.items() < after.items()  # summaries of old waves were not touched
    assert len({(r.period_from, r.period_to) for r in found}) == 15
    for r in found:
        values = sorted(s for (p, d), part in salaries.items() if d == r.domain and r.period_from <= p <= r.period_to for s in part)
        assert r.n == len(values) and r.value == values[math.ceil(round(r.p * r.n, 9)) - 1]
