"""Persons under mistyped household numbers, on errors planted for the test."""

import random

from pyspark.sql import functions as F

from wavelens.operators.linkage import link_mistyped, match_weights, possible_numbers


def test_every_swap_can_be_undone(spark):
    numbers = [7, 10, 1047, 100, 24680, 11]
    swapped = {(n, int("".join([*s[:i], s[i + 1], s[i], *s[i + 2:]]))) for n in numbers for s in [str(n)] for i in range(len(s) - 1)}
    rows = spark.createDataFrame([(n, t) for n, t in swapped | {(n, n) for n in numbers}], "n bigint, typed bigint")
    found = rows.select("n", "typed", possible_numbers(F.col("typed")).alias("all")).collect()
    assert all(r.n in r["all"] and r["all"][0] == r.typed and len(r["all"]) <= len(str(r.typed)) + 1 for r in found)


def test_weights_tell_matches_from_others():
    patterns = {(True, (True, True)): 900, (True, (True, False)): 90, (True, (False, False)): 30, (False, (True, True)): 40,
                (False, (False, False)): 2000, (False, (False, True)): 200, (False, (True, None)): 5}
    weights = match_weights(patterns)
    assert weights[True, (True, True)] > weights[False, (True, True)] > 0 > weights[False, (False, True)]
    assert match_weights({}) == {}


def test_planted_errors_are_found(spark):
    rng = random.Random(3)
    people = [(h, p, str(rng.randint(1, 40)), rng.choice("12"), rng.randint(0, 90)) for h in range(1000, 2600) for p in (1, 2)]
    new, truth = [], []
    for i, (h, p, place, sex, age) in enumerate(people):
        if h % 7:  # the others were not interviewed before
            wrong = i % 10 < 2
            typed = int(f"{str(h)[:2]}{str(h)[3]}{str(h)[2]}") if wrong else h
            new.append((len(truth), typed, p, place if rng.random() < 0.98 else None, sex, age + rng.randint(0, 1)))
            truth.append((h if h % 3 else None, typed != h))
    columns = "household_id int, person_id int, place string, sex string, age int"
    links = {r.row: r.linked_household_id for r in link_mistyped(
        spark.createDataFrame(new, f"row int, {columns}"), spark.createDataFrame([x for x in people if x[0] % 3] * 2, columns),
        "row", ("place", "sex"), growing=("age",)).collect()}
    for mistyped in (True, False):
        mine = [(links.get(i), h) for i, (h, wrong) in enumerate(truth) if wrong is mistyped]
        assert len(mine) > 300
        assert sum(a == h for a, h in mine if a) >= 0.95 * sum(a is not None for a, _ in mine)
        assert sum(a == h for a, h in mine if h) >= 0.95 * sum(h is not None for _, h in mine)
