"""Linked interviews on hand-made rows, and estimates and held-out predictions against plain sums."""

import os
from collections import defaultdict

import pytest

from wavelens.operators.panel import linked_interviews, person_interviews
from wavelens.plans import longitudinal, models, population

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_only_consecutive_interviews_without_conflict_are_linked(spark):
    registry = spark.createDataFrame([("w1", 2025, 1), ("w2", 2025, 2), ("w3", 2025, 3)],
                                     "period string, wave_year int, wave_quarter int")
    rows = spark.createDataFrame([
        ("w1", 1, 1, 1, "2", 100.0), ("w1", 1, 1, 1, "2", 100.0), ("w2", 1, 1, 1, "2", 130.0),
        ("w3", 1, 1, None, "5", None),
        ("w1", 1, 2, 1, "2", 100.0), ("w3", 1, 2, 1, "2", 100.0),  # a wave missed
        ("w1", 2, 1, 1, "2", 100.0), ("w2", 2, 1, 1, "2", 100.0), ("w2", 2, 1, 1, "2", None),  # a conflict
        ("w1", None, 1, 1, "2", 1.0), ("w2", None, 1, 1, "2", 1.0)],
        "period string, household_id bigint, person_id bigint, employed int, job_category string, salary double")
    links = linked_interviews(person_interviews(rows), registry).orderBy("period_from").collect()
    assert [(r.household_id, r.person_id, r.period_from, r.period_to, r.salary_change) for r in links] == [
        (1, 1, "w1", "w2", 30.0), (1, 1, "w2", "w3", None)]


def test_flows_add_up(spark):
    flows = longitudinal.labour_flows(spark, DATA).collect()
    shares = defaultdict(float)
    for r in flows:
        shares[r.period_from, r.state_from] += r.share
    assert shares and all(s == pytest.approx(1) for s in shares.values())
    assert sum(r.persons for r in flows) == longitudinal.link_panel(spark, DATA).count()


def test_estimates_against_plain_sums(spark):
    found = {(r.period, r.domain): r for r in longitudinal.population_estimates(spark, DATA).collect()}
    people, earners = defaultdict(float), defaultdict(list)
    for r in population.validated(spark, DATA).where("weight > 0").collect():
        for domain in (r.domain, "TOTAL"):
            people[r.period, domain] += r.weight
    for r in population.population(spark, DATA).where("weight > 0").collect():
        for domain in (r.domain, "TOTAL"):
            earners[r.period, domain].append((r.salary, r.weight))
    assert found.keys() == people.keys()
    for key, row in found.items():
        total, running = sum(w for _, w in earners[key]), 0.0
        assert row.persons == pytest.approx(people[key]) and row.wage_earners == pytest.approx(total)
        for salary, weight in sorted(earners[key]):
            running += weight
            if running >= total / 2 - 1e-6:
                assert row.median_salary == salary
                break


def test_new_wave_gets_the_nearest_old_segment(spark):
    rows = models.segment_new_wave(spark, DATA).collect()
    assert len(rows) == population.holdout_population(spark, DATA).count() > 0
    centres = {(r.cluster, r.centre_age, r.centre_tenure, r.centre_weekly_hours) for r in rows}
    assert len(centres) == len({r.cluster for r in rows})
    ages = [c[1] for c in sorted(centres)]
    assert ages == sorted(ages)


def test_households_stay_in_one_fold(spark):
    rows = models.cross_validate_by_household(spark, DATA).collect()
    folds = defaultdict(set)
    for r in rows:
        folds[r.household_id].add(r.fold)
    assert len(rows) == population.train_population(spark, DATA).count()
    assert all(len(f) == 1 for f in folds.values()) and all(r.prediction is not None for r in rows)


def test_backtest_trains_on_all_earlier_waves(spark):
    rows = models.rolling_backtest(spark, DATA).orderBy("period").collect()
    assert all(b.n_train == a.n_train + a.n for a, b in zip(rows, rows[1:]))
    last, direct = rows[-1], models.ridge_holdout_metrics(spark, DATA).first()
    assert (last.n, last.rmse) == (direct.n, pytest.approx(direct.rmse))


def test_worker_segments_report_every_sweep(spark, tmp_path):
    rows = models.segment_workers(spark, DATA, str(tmp_path)).collect()
    assert [(r.feature_set, r.k) for r in rows] == [(s, k) for s in ("without_salary", "with_salary") for k in (2, 3, 4, 5)]
    profile = spark.read.parquet(f"{tmp_path}/profile").collect()
    assert sum(r.n for r in profile) == population.train_population(spark, DATA).count()
