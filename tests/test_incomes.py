"""Imputed and flagged salaries, household incomes and wage changes against plain loops over the rows."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wavelens.operators.donors import nearest_donor_values
from wavelens.operators.stats import ranked_values
from wavelens.plans import incomes, weighting
from wavelens.plans.population import population, tables, validated

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_donor_of_the_strictest_level_nearest_in_age(spark):
    donors = spark.createDataFrame([("a", "x", 20.0, 1.0), ("a", "x", 31.0, 2.0), ("a", None, 40.0, 3.0), ("b", "z", 50.0, 4.0)],
                                   "job string, place string, age double, pay double")
    people = [(1, "a", "x", 26.0, None), (2, "a", None, 20.0, None), (3, "a", "q", 39.0, -1.0), (4, "c", "x", 30.0, None),
              (1, "a", "x", 26.0, None)]
    rows = spark.createDataFrame(people, "id int, job string, place string, age double, pay double")
    found = nearest_donor_values(rows, donors, "pay", "age", [("job", "place"), ("job",)]).select("id", "pay", "gap", "level")
    assert sorted(map(tuple, found.collect())) == [(1, 2.0, 5.0, 1), (1, 2.0, 5.0, 1), (2, 3.0, 20.0, 1), (3, 3.0, 1.0, 2),
                                                   (4, None, None, 3)]


def test_imputed_salaries_come_from_the_nearest_donors(spark):
    rows = incomes.impute_missing_salaries(spark, DATA).collect()
    own, filled = ([r for r in rows if r.imputed is x] for x in (False, True))
    assert len(own) == population(spark, DATA).count() and filled
    for r in filled:
        for level, keys in enumerate((("period", "job_category", "domain", "education"), ("period", "job_category", "domain"),
                                      ("period", "job_category")), 1):
            same = [d for d in own if all(d[k] == r[k] for k in keys)]
            if same:
                gap = min(abs(d.age - r.age) for d in same)
                assert (r.level, r.age_gap) == (level, gap)
                assert r.salary in {d.salary for d in same if abs(d.age - r.age) == gap}
                break
        else:
            assert (r.level, r.salary, r.age_gap) == (4, None, None)


def test_ranked_values(spark):
    rows = [("a", x / 7) for x in range(-50, 50)] + [("a", 0.5)] * 40 + [("b", 1.0), (None, 2.0), (None, 1.5)]
    found = ranked_values(spark.createDataFrame(rows, "g string, v double"), "g", "v", {"a": [1, 71, 140], "b": [1], None: [2]})
    mine = sorted(v for g, v in rows if g == "a")
    assert found == {"a": [mine[0], mine[70], mine[139]], "b": [1.0], None: [2.0]}


def test_ranges_hold_nine_of_ten_salaries(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = incomes.flag_unusual_salaries(spark, data, str(tmp_path)).collect()
    assert len(rows) == population(spark, data).where("period = '2026T1'").count()
    assert 0.85 < sum(r.flag == "usual" for r in rows) / len(rows) < 0.95
    errors = defaultdict(list)
    for r in spark.read.parquet(f"{tmp_path}/predictions").where("period = '2025T4'").collect():
        for level in (r.education, None):
            errors[level].append(r.salary - r.prediction)
    for r in rows:
        comparable = sorted(errors[r.education] if len(errors[r.education]) >= 19 else errors[None])
        k = (len(comparable) + 1) // 20
        assert (r.lower - r.prediction, r.upper - r.prediction) == pytest.approx((comparable[k - 1], comparable[-k]))
        assert r.flag == ("low" if r.salary < r.lower else "high" if r.salary > r.upper else "usual")


def test_household_incomes(spark):
    people = defaultdict(set)
    for r in validated(spark, DATA).where("household_id IS NOT NULL").collect():
        people[r.period, r.household_id].add((r.person_id, r.employed, r.salary))
    found = {r.period: r for r in incomes.household_income_inequality(spark, DATA).collect()}
    assert found.keys() == {p for p, _ in people}
    for period, row in found.items():
        homes = [m for (p, _), m in people.items() if p == period]
        y = sorted(sum(s for _, e, s in m if e == 1 and s and s > 0) / len(m) for m in homes)
        assert (row.households, row.members) == (len(y), sum(map(len, homes)))
        assert row.median_income == pytest.approx(y[math.ceil(len(y) / 2) - 1])
        assert row.gini == pytest.approx(sum(abs(a - b) for a in y for b in y) / (2 * len(y) ** 2 * (sum(y) / len(y))))
        assert row.share_without_income == pytest.approx(y.count(0) / len(y))


def test_wage_changes(spark):
    rows = population(spark, DATA).where("weight > 0").collect()
    found = {(r.period_from, r.domain): r for r in weighting.wage_change_significance(spark, DATA).collect()}
    pairs = {tuple(r) for r in weighting.consecutive_waves(tables(spark, DATA).registry).collect()}
    checked = 0
    for a, b in pairs:
        for domain in {r.domain for r in rows} | {"TOTAL"}:
            sides = [[r for r in rows if r.period == p and domain in (r.domain, "TOTAL")] for p in (a, b)]
            if not all(sides):
                assert (a, domain) not in found
                continue
            mean = [sum(r.weight * r.salary for r in s) / sum(r.weight for r in s) for s in sides]
            u = defaultdict(float)
            for side, m, sign in zip(sides, mean, (-1, 1), strict=True):
                for r in side:
                    u[r.household_id] += sign * r.weight * (r.salary - m) / sum(x.weight for x in side)
            row, h = found[a, domain], len(u)
            error = math.sqrt(h / (h - 1) * sum(x * x for x in u.values())) if h > 1 else None
            assert (row.households, row.change, row.standard_error) == (h, pytest.approx(mean[1] - mean[0]), error and pytest.approx(error))
            assert row.significant is (None if error is None else abs(row.change) > 1.96 * error)
            checked += 1
    assert checked == len(found) > 10
