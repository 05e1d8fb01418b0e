"""Reports between waves: their laws on stored tables, and results that outlive later calls."""

import os

from pyspark.sql import functions as F

from wavelens.plans import models, monitoring, population

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_departments_cover_the_population(spark):
    rows = monitoring.salary_by_department(spark, DATA).collect()
    assert sum(r.n for r in rows) == population.population(spark, DATA).count()
    assert all(len(r.department) == 2 and r.label for r in rows if r.department)


def test_quarantine_counts_only_unknown_waves(spark):
    rows = monitoring.quarantine_summary(spark, DATA).collect()
    known = {r.period for r in population.tables(spark, DATA).registry.collect()}
    assert not known & {r.period for r in rows}
    assert all(r.n_files > 0 and r.n_households <= r.n_rows for r in rows)


def test_attrition_counts_every_household_once(spark):
    rows = monitoring.household_panel_attrition(spark, DATA).collect()
    distinct = {r.period: r.n for r in population.validated(spark, DATA).groupBy("period")
                .agg(F.countDistinct("household_id").alias("n")).collect()}
    for period in {r.period_from for r in rows}:
        assert sum(r.households for r in rows if r.period_from == period) == distinct[period]
    assert all(0 <= r.dropped <= r.households for r in rows)


def test_drift_against_plain_shares(spark):
    found = {r.variable: r.distance for r in monitoring.predictor_drift(spark, DATA).collect()}
    rows = population.population(spark, DATA).collect()
    assert len(found) == 7
    for name in ("salary", "age", "domain"):
        old = [r[name] for r in rows if r.wave_year == 2025]
        new = [r[name] for r in rows if r.period == "2026T1"]
        values = set(old) | set(new)
        if name == "domain":
            expected = sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in values) / 2
        else:
            expected = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new))
                           for v in values)
        assert abs(found[name] - expected) < 1e-9


def test_a_result_stays_readable_when_the_job_runs_again(spark):
    first = models.kmeans_segments(spark, DATA)
    n = first.count()
    models.kmeans_segments(spark, DATA)
    models.cluster_profile(spark, DATA).collect()
    assert first.count() == n > 0
