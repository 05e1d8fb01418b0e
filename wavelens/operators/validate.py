"""Typing, feature derivation and code validation of harmonised rows (before any filtering)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.spec import LABOUR_SURVEY, SurveySpec


def cast_types(df: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Cast the numeric columns to their final types in one projection (NULL when a value does
    not fit)."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in spec.numeric_types
                           if name in df.columns})


def known_codes(df: DataFrame, vocabularies: Mapping[str, Sequence[str]], unknown: str) -> DataFrame:
    """Closed vocabularies: each column of ``vocabularies`` keeps its listed codes only; every other
    value, NULL included, becomes ``unknown``."""
    listed = {name: F.when(F.col(name).isin(*codes), F.col(name)) for name, codes in vocabularies.items()}
    return df.withColumns(listed).fillna(unknown, list(listed))


def filled_codes(df: DataFrame, columns: Sequence[str], unknown: str) -> DataFrame:
    """Open vocabularies: any code is valid; a NULL or empty one becomes ``unknown``."""
    return df.replace("", None, list(columns)).fillna(unknown, list(columns))


def validate_codes(df: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Apply the specification's closed and open vocabularies to the code columns."""
    return filled_codes(known_codes(df, dict(spec.closed_codes), spec.sentinel), spec.open_codes, spec.sentinel)


def tenure_expr(years: str = "tenure_years", months: str = "tenure_months") -> Column:
    """Years plus months / 12; NULL when either part is."""
    return F.col(years) + F.col(months) / 12.0


def derive_tenure(df: DataFrame) -> DataFrame:
    return df.withColumn("tenure", tenure_expr())


def validated_rows(harmonised: DataFrame, spec: SurveySpec = LABOUR_SURVEY) -> DataFrame:
    """Harmonised rows with tenure derived and codes validated, in canonical column order."""
    extra = [c for c in harmonised.columns if c not in spec.harmonised_columns]
    df = validate_codes(derive_tenure(cast_types(harmonised, spec)), spec)
    return df.select(*spec.prepared_columns, *extra)
