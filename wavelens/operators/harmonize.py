"""Harmonisation of raw waves whose layouts drift: column names in any case, numbers as text or
as doubles, codes with stray decimals and padding.

Each raw source is mapped onto the same analytic schema with one projection of built-in
expressions, so the work stays inside whole-stage code generation and scans read only the
required columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelens.functions.parse import as_double, clean_text, code_text, finite, parse_number, present_code, strip_space
from wavelens.spec import SurveySpec


class MissingColumnsError(ValueError):
    """A raw source lacks required columns; the message names every one of them."""

    def __init__(self, source: str, missing: Sequence[str]):
        self.source = source
        self.missing = tuple(missing)
        super().__init__(f"{source}: missing required columns {', '.join(self.missing)}")


def match_columns(columns: Iterable[str], required: Sequence[str]) -> dict[str, str | None]:
    """Map each required name to the actual column whose name equals it ignoring case."""
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    return {r: by_lower.get(r.lower()) for r in required}


def require_columns(sources: Mapping[str, DataFrame], required: Sequence[str]) -> None:
    """Raise one error naming every required column that any of the sources lacks."""
    absent = [f"{source}.{name}" for source, df in sources.items()
              for name, actual in match_columns(df.columns, required).items() if actual is None]
    if absent:
        raise MissingColumnsError("raw sources", absent)


def resolve_columns(df: DataFrame, required: Sequence[str], source: str = "source") -> dict[str, str]:
    """Like :func:`match_columns` but raise one error naming every absent column."""
    matched = match_columns(df.columns, required)
    missing = [r for r, actual in matched.items() if actual is None]
    if missing:
        raise MissingColumnsError(source, missing)
    return {r: a for r, a in matched.items() if a is not None}


def select_required(df: DataFrame, required: Sequence[str], source: str = "source") -> DataFrame:
    """Pick the required columns case-insensitively, in canonical order and spelling."""
    actual = resolve_columns(df, required, source)
    return df.select(*[F.col(actual[r]).alias(r) for r in required])


def harmonise_source(df: DataFrame, spec: SurveySpec, source: str = "source",
                     extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Map one raw source onto the analytic schema plus ``source_file``.

    Numbers are parsed (junk, NaN and blanks become NULL) and cast to their final type; codes are
    normalised to text.  ``extra`` lists (raw name, output name) pairs of further columns carried
    as trimmed text, such as a municipality code.

    Values are stripped of white space, then parsed, then checked, each in a projection of its own that uses
    the one before.  So every value is parsed once, and the code that Spark generates for a row stays short
    enough for the JVM to compile: it interprets methods over 8,000 bytes, which takes several times as long.
    """
    extra_raw = tuple(raw for raw, _ in extra)
    actual = resolve_columns(df, spec.required_raw + ("source_file",) + extra_raw, source)
    types = {f.name: f.dataType for f in df.schema.fields}
    stage = []
    for raw, name in spec.renames:
        c, dt = F.col(actual[raw]), types[actual[raw]]
        stage.append((strip_space(c) if isinstance(dt, T.StringType) else c).alias(name))
    stage.append(F.col(actual["source_file"]).cast("string").alias("source_file"))
    for raw, name in extra:
        stage.append(clean_text(F.col(actual[raw]), types[actual[raw]]).alias(name))
    stripped = df.select(*stage)
    parsed, checked = [], []
    for raw, name in spec.renames:
        c, dt = F.col(name), types[actual[raw]]
        if name in spec.code_columns:
            parsed.append(code_text(c, dt, stripped=True).alias(name))
            checked.append(present_code(c).alias(name))
        elif spec.type_of(name) == "double":
            parsed.append(as_double(c, dt, stripped=True).alias(name))
            checked.append(finite(c).alias(name))
        else:
            parsed.append(parse_number(c, dt, spec.type_of(name), stripped=True).alias(name))
            checked.append(c)
    rest = ["source_file", *[name for _, name in extra]]
    return stripped.select(*parsed, *rest).select(*checked, *rest)


def union_waves(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates are kept and the column sets must match."""
    return reduce(DataFrame.unionByName, frames)


def tag_provenance(rows: DataFrame, files: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach period, wave_year and wave_quarter from the delivery log and the registry.

    ``files`` holds (file_name, period) of the deliveries to keep; rows of other files drop out.
    The provenance never comes from the row's own reported year or quarter.
    """
    waves = F.broadcast(registry.select("period", "wave_year", "wave_quarter").dropDuplicates(["period"]))
    tagged = files.select(F.col("file_name").alias("source_file"), "period").join(waves, "period")
    return rows.join(tagged, "source_file")
