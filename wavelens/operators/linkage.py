"""Linking records of one person whose household number may be mistyped."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shares of agreeing answers are kept off 0 and 1, where a single answer would decide.
LEAST = 1e-6
Pattern = tuple[bool | None, ...]


def possible_numbers(typed: Column) -> Column:
    """The number itself, then all from which it comes by swapping two neighbouring digits.

    A swap can have moved a zero to the front, where it was lost.
    """
    digits = F.concat(F.lit("0"), typed.cast("string"))
    places = F.sequence(F.lit(1), F.length(digits) - 1)

    def swapped(i: Column) -> Column:
        parts = (F.substring(digits, F.lit(1), i - 1), F.substring(digits, i + 1, F.lit(1)), F.substring(digits, i, F.lit(1)),
                 F.substring(digits, i + 2, F.length(digits)))
        return F.concat(*parts).cast("bigint")

    return F.array_distinct(F.concat(F.array(typed.cast("bigint")), F.transform(places, swapped)))


def match_weights(patterns: Mapping[tuple[bool, Pattern], int], rounds: int = 200) -> dict[tuple[bool, Pattern], float]:
    """Log odds that a pair with each pattern is one person, from the counts of all patterns alone.

    A pattern says whether the number is the typed one, and for each answer whether it agrees (None: not
    known).  Expectation maximisation finds how often answers agree among matches and among other pairs,
    and the share of matches with and without a swap.
    """
    size = len(next(iter(patterns))[1]) if patterns else 0
    agree = {True: [0.9] * size, False: [0.2] * size}
    share = {True: 0.5, False: 0.1}

    def odds(own: bool, pattern: Pattern) -> float:
        total = math.log(share[own] / (1 - share[own]))
        for k, same in enumerate(pattern):
            if same is not None:
                m, u = agree[True][k], agree[False][k]
                total += math.log(m / u) if same else math.log((1 - m) / (1 - u))
        return total

    def inside(x: float) -> float:
        return min(max(x, LEAST), 1 - LEAST)

    for _ in range(rounds):
        matches = {key: n / (1 + math.exp(-odds(*key))) for key, n in patterns.items()}
        for own in (True, False):
            of = {k: n for k, n in patterns.items() if k[0] is own}
            if of:
                share[own] = inside(sum(matches[k] for k in of) / sum(of.values()))
        for is_match in (True, False):
            weight = {k: matches[k] if is_match else patterns[k] - matches[k] for k in patterns}
            for i in range(size):
                known = sum(w for (_, p), w in weight.items() if p[i] is not None)
                agree[is_match][i] = inside(sum(w for (_, p), w in weight.items() if p[i]) / known) if known else 0.5
    return {key: odds(*key) for key in patterns}


def link_mistyped(new: DataFrame, earlier: DataFrame, row: str, answers: Sequence[str],
                  growing: Sequence[str] = ()) -> DataFrame:
    """``row`` and ``linked_household_id`` for every row of ``new`` whose person is found in ``earlier``.

    Both tables have household_id, person_id and the columns to compare: ``answers`` that stay the same, and numbers
    ``growing`` by at most one from wave to wave.  ``row`` identifies the rows of ``new``.  Only persons with the same
    person number in a household with a possible number are compared, so there are a few pairs for each row.
    Of these the likeliest is linked, if it is more likely right than wrong.
    """
    compared = [*answers, *growing]
    persons = earlier.groupBy("household_id", "person_id").agg(*(F.min(c).alias(f"_{c}") for c in compared))
    pairs = (new.select(row, "person_id", F.col("household_id").alias("typed"), *compared,
                        F.explode(possible_numbers(F.col("household_id"))).alias("household_id"))
             .join(persons, ["household_id", "person_id"]))
    same = [F.col(c) == F.col(f"_{c}") for c in answers] + [(F.col(c) - F.col(f"_{c}")).isin(0, 1) for c in growing]
    pairs = pairs.select(row, "household_id", (F.col("household_id") == F.col("typed")).alias("own"),
                         *(s.alias(f"same{i}") for i, s in enumerate(same)))
    pattern = ["own", *(f"same{i}" for i in range(len(same)))]
    counts = {(r.own, tuple(r[1:-1])): r.n for r in pairs.groupBy(*pattern).agg(F.count("*").alias("n")).collect()}
    weights = new.sparkSession.createDataFrame(
        [(own, *found, w) for (own, found), w in match_weights(counts).items() if w > 0],
        ", ".join(f"_{name} boolean" for name in pattern) + ", weight double")
    known = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in pattern]
    best = Window.partitionBy(row).orderBy(F.desc("weight"), F.desc("own"), "household_id")
    return (pairs.join(F.broadcast(weights), known).withColumn("place", F.row_number().over(best)).where("place = 1")
            .select(row, F.col("household_id").alias("linked_household_id")))
