"""Rotating-panel views: persons shared by consecutive waves, households per wave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A person's step from one wave to the next.
STEP = ("household_id", "person_id", "period_from", "period_to")


def panel_overlap(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct persons of each wave, of the next wave, and of both.

    Each person is grouped once into the set of waves they appear in (never more than the registry
    has), and those sets are counted per wave; the waves' person sets are not joined.
    """
    order = Window.orderBy("wave_year", "wave_quarter", "period")
    waves = (registry.select("period", "wave_year", "wave_quarter").dropDuplicates(["period"])
             .withColumn("period_to", F.lead("period").over(order)))
    seen = (rows.where("household_id IS NOT NULL AND person_id IS NOT NULL")
            .groupBy("household_id", "person_id").agg(F.collect_set("period").alias("seen")))
    counts = (seen.select(F.explode("seen").alias("period"), "seen")
              .join(F.broadcast(waves.select("period", "period_to")), "period")
              .groupBy("period").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.array_contains("seen", F.col("period_to"))).alias("both")))
    return (waves.join(counts, "period", "left").fillna(0, ["n", "both"])
            .withColumn("n_to", F.lead("n").over(order))
            .where("period_to IS NOT NULL")
            .select(F.col("period").alias("period_from"), "period_to", F.col("n").alias("n_from"), "n_to",
                    F.col("both").alias("n_both"))
            .orderBy("period_from"))


def person_interviews(rows: DataFrame) -> DataFrame:
    """One row per person and wave: employed, job_category and salary, or ``conflict`` where rows disagree.

    Rows without a household or person number belong to nobody.  Repeated rows are one interview.
    """
    answers = F.struct("employed", "job_category", "salary")
    return (rows.where("household_id IS NOT NULL AND person_id IS NOT NULL")
            .groupBy("period", "household_id", "person_id")
            .agg(F.min(answers).alias("answers"), F.max(answers).alias("other"))
            .select("period", "household_id", "person_id", "answers", (F.col("answers") != F.col("other")).alias("conflict")))


def linked_interviews(interviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Pairs of interviews of one person in consecutive waves, both free of conflict.

    A person has at most one interview per registered wave, so each window holds a few rows.
    """
    order = Window.orderBy("wave_year", "wave_quarter", "period")
    waves = (registry.select("period", "wave_year", "wave_quarter").dropDuplicates(["period"])
             .select("period", F.row_number().over(order).alias("wave")))
    person = Window.partitionBy("household_id", "person_id").orderBy("wave")
    current = F.struct("wave", "period", "answers", "conflict")
    pairs = (interviews.join(F.broadcast(waves), "period")
             .select("household_id", "person_id", current.alias("a"), F.lead(current).over(person).alias("b"))
             .where("b.wave = a.wave + 1 AND NOT a.conflict AND NOT b.conflict"))
    return pairs.select("household_id", "person_id", F.col("a.period").alias("period_from"),
                        F.col("b.period").alias("period_to"), *_changes("a.answers", "b.answers"))


def _changes(earlier: str, later: str) -> list[Column]:
    """Both sides of each answer, and the change of the salary."""
    both = [F.col(f"{side}.{c}").alias(f"{c}_{when}") for c in ("employed", "job_category", "salary")
            for side, when in ((earlier, "from"), (later, "to"))]
    return [*both, (F.col(f"{later}.salary") - F.col(f"{earlier}.salary")).alias("salary_change")]


def link_states(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """What ``rows`` say about each person's step from one registered wave to the next.

    Each row counts for two steps: from its wave and to it.  A step keeps the smallest and largest answers of
    either side, so rows may come in any order, in parts (see :func:`merged_states`) or twice.
    """
    order = Window.orderBy("wave_year", "wave_quarter", "period")
    waves = registry.select("period", "wave_year", "wave_quarter").dropDuplicates(["period"])
    steps = waves.select(F.col("period").alias("period_from"), F.lead("period").over(order).alias("period_to"))
    sides = (steps.where("period_to IS NOT NULL")
             .select(F.explode(F.array("period_from", "period_to")).alias("period"), "period_from", "period_to"))
    answers = F.struct("employed", "job_category", "salary")
    bounds = [bound(F.when(F.col("period") == F.col(f"period_{when}"), answers)).alias(f"{name}_{when}")
              for when in ("from", "to") for name, bound in (("least", F.min), ("most", F.max))]
    return (rows.where("household_id IS NOT NULL AND person_id IS NOT NULL").join(F.broadcast(sides), "period")
            .groupBy(*STEP).agg(*bounds))


def merged_states(states: DataFrame) -> DataFrame:
    """One state per step, from the states of several parts of the rows."""
    bounds = [bound(f"{name}_{when}").alias(f"{name}_{when}")
              for when in ("from", "to") for name, bound in (("least", F.min), ("most", F.max))]
    return states.groupBy(*STEP).agg(*bounds)


def links_of_states(states: DataFrame) -> DataFrame:
    """The links among ``states``: steps with an interview on both sides and no conflict on either."""
    return (states.where("least_from = most_from AND least_to = most_to")
            .select("household_id", "person_id", "period_from", "period_to", *_changes("least_from", "least_to")))


def distinct_households(rows: DataFrame, log_registers: int = 16) -> DataFrame:
    """Approximate distinct non-NULL households per wave, from one mergeable sketch each.

    With 2^16 registers the standard error is 0.4%; five times as much is practically never exceeded.
    """
    sketch = F.hll_sketch_agg("household_id", F.lit(log_registers))
    return (rows.where("household_id IS NOT NULL").groupBy("period")
            .agg(F.hll_sketch_estimate(sketch).alias("households")).orderBy("period"))
