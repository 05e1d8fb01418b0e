"""Data-quality audits: missing values, repeated keys, code frequencies and unparsable numbers.

Each audit is one aggregate over the rows (or two chained aggregates for the key audit), with
map-side partial aggregation, so a key or code holding a third of all rows is pre-combined in
every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.functions.parse import is_present, is_unparsable
from wavelens.operators.harmonize import resolve_columns
from wavelens.operators.validate import validate_codes
from wavelens.spec import LABOUR_SURVEY, SurveySpec


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)[column] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missingness_report(df: DataFrame, columns: Sequence[str], sentinel: str,
                       by: Sequence[str] = ()) -> DataFrame:
    """Per column (and group): NULL-or-NaN count, its percentage, the total and sentinel count.

    The percentage is rounded half up to 2 decimals and NULL on empty input.
    """
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("n_total")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(_is_missing(df, c)).alias(f"m{i}"))
        aggs.append((F.count_if(F.col(c) == sentinel) if c in strings else F.lit(0)).alias(f"s{i}"))
    counts = df.groupBy(*by).agg(*aggs)
    entries = [F.struct(
        F.lit(c).alias("variable"), F.col(f"m{i}").cast("bigint").alias("n_missing"),
        F.round(F.try_divide(F.col(f"m{i}") * 100.0, F.col("n_total")), 2).alias("pct_missing"),
        F.col("n_total").cast("bigint").alias("n_total"),
        F.col(f"s{i}").cast("bigint").alias("n_sentinel")) for i, c in enumerate(columns)]
    return counts.select(*by, F.inline(F.array(*entries)))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their row counts; NULL key parts equal each other."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose key repeats, each occurrence kept.

    A left-semi join against the repeated keys with NULL-safe equality; adaptive execution picks
    the join from their real size and splits a hot key's partition.
    """
    keys = duplicate_keys(df, key).select(*key)
    cond = [df[k].eqNullSafe(keys[k]) for k in key]
    return df.join(keys, cond, "left_semi")


def uniqueness_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Over repeated keys: number of keys, rows involved, exact copies and conflicting variants.

    Rows A, A, B, C under one key give 1 key, 4 rows, 1 exact duplicate and 2 conflicts.
    Only the key columns of all rows are shuffled; full rows are compared under repeated keys alone,
    their exact copies pre-combined per task.
    """
    variants = duplicate_rows(df, key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = (variants.groupBy(*key)
               .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
               .filter(F.col("rows") > 1))
    zero = F.lit(0).cast("bigint")
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum("rows"), zero).cast("bigint").alias("rows_involved"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), zero).cast("bigint").alias("exact_duplicates"),
        F.coalesce(F.sum(F.col("distinct_rows") - 1), zero).cast("bigint").alias("conflicts"))


def code_audit(df: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Frequency of each normalised code per categorical column and what validation makes of it."""
    raw = df.select(*spec.code_columns, *[F.col(c).alias(f"raw_{c}") for c in spec.code_columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"raw_{c}").alias("code"),
                               F.col(c).alias("validated")) for c in spec.code_columns])
    return (validate_codes(raw, spec).select(F.inline(pairs))
            .groupBy("variable", "code", "validated").agg(F.count(F.lit(1)).alias("n"))
            .select("variable", "code", "n", "validated").orderBy("variable", "code"))


def unparsable_values(raw: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Per numeric column of a text source: present values and those not a decimal number."""
    numeric = [(raw_name, name) for raw_name, name in spec.renames if name not in spec.code_columns]
    actual = resolve_columns(raw, [r for r, _ in numeric])
    aggs = []
    for i, (raw_name, _) in enumerate(numeric):
        c = F.col(actual[raw_name]).cast("string")
        aggs += [F.count_if(is_present(c)).alias(f"p{i}"),
                 F.count_if(c.isNotNull() & is_unparsable(c)).alias(f"u{i}")]
    entries = [F.struct(F.lit(name).alias("variable"), F.col(f"p{i}").cast("bigint").alias("n_present"),
                        F.col(f"u{i}").cast("bigint").alias("n_unparsable"))
               for i, (_, name) in enumerate(numeric)]
    return raw.agg(*aggs).select(F.inline(F.array(*entries)))
