"""The analytic population: ordered named rules, the filter, its funnel and the excluded rows.

Every rule is a Spark SQL predicate; a NULL verdict fails.  Each row's first failing step is one
CASE expression, so the filter, the per-rule funnel (overall or per group) and the quarantine of
excluded rows all come from a single pass with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.spec import LABOUR_SURVEY, Rule, SurveySpec


def rule_passes(rule: Rule) -> Column:
    return F.coalesce(F.expr(rule.predicate), F.lit(False))


def first_failed_step(rules: Sequence[Rule]) -> Column:
    """1-based index of the first rule the row fails, 0 when it passes them all."""
    expr = None
    for step, rule in enumerate(rules, start=1):
        expr = (F.when(~rule_passes(rule), F.lit(step)) if expr is None
                else expr.when(~rule_passes(rule), F.lit(step)))
    return expr.otherwise(F.lit(0))


def passes_all(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule_passes(rule)
    return cond


def filter_population(df: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Rows passing every rule; repeated rows and repeated keys are kept."""
    return df.filter(passes_all(spec.rules))


def filter_funnel(df: DataFrame, spec: SurveySpec = LABOUR_SURVEY,
                  by: Sequence[str] = ()) -> DataFrame:
    """Rows excluded and remaining after each ordered rule, optionally per group.

    A row failing several rules is counted once, at its first.  Law: the exclusions plus n_final
    add up to n_initial.
    """
    rules = spec.rules
    # The first failed step is projected once and then counted per step, so the rule
    # predicates are evaluated (and optimised) once per row rather than once per aggregate.
    steps = df.select(*by, first_failed_step(rules).alias("_failed"))
    failed = F.col("_failed")
    aggs = [F.count(F.lit(1)).alias("n_initial")]
    for step in range(1, len(rules) + 1):
        aggs.append(F.count_if(failed == step).alias(f"x{step}"))
    counts = steps.groupBy(*by).agg(*aggs)
    remaining = F.col("n_initial")
    steps = []
    for step, rule in enumerate(rules, start=1):
        remaining = remaining - F.col(f"x{step}")
        steps.append(F.struct(
            F.lit(step).cast("int").alias("step"),
            F.lit(rule.name).alias("rule"),
            F.col(f"x{step}").cast("bigint").alias("excluded"),
            remaining.cast("bigint").alias("remaining")))
    return counts.select(
        *by, F.inline(F.array(*steps)), F.col("n_initial").cast("bigint").alias("n_initial"),
        remaining.cast("bigint").alias("n_final"))


def excluded_rows(df: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Every row failing at least one rule, with the step and name of the first it fails."""
    names = F.array(*[F.lit(r.name) for r in spec.rules])
    return (df.withColumn("failed_step", first_failed_step(spec.rules).cast("int"))
            .filter(F.col("failed_step") > 0)
            .withColumn("failed_rule", F.element_at(names, F.col("failed_step"))))
