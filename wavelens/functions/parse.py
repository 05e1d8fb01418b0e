"""Parsing of raw survey values into numbers and normalised codes, as Spark Column expressions.

Raw files deliver the same question as text in one wave and as a number in another, so every
helper looks at the source column's type and returns an expression of a fixed output type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Spaces, tabs and line breaks.
WHITE_SPACE = " \t\n\x0b\f\r"
# Text tokens that mean "missing" in a code column once white space is stripped.
MISSING_CODE_TOKENS = ("nan", "None", "")


def strip_space(c: Column) -> Column:
    """Text without leading and trailing white space.  The time does not depend on white space inside."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def finite(c: Column) -> Column:
    """A double, or NULL where it is NaN or infinite.  Spark orders NaN after infinity."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def as_double(c: Column, source_type: T.DataType, stripped: bool = False) -> Column:
    """A raw value as a double, NULL for text that is no decimal number.

    It may be NaN or infinite, as is text with a huge exponent: see :func:`finite`.
    """
    if isinstance(source_type, T.NumericType):
        return c.cast("double")
    text = c if stripped and isinstance(source_type, T.StringType) else strip_space(c.cast("string"))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_number(c: Column, source_type: T.DataType, target: str = "double",
                 stripped: bool = False) -> Column:
    """Read a raw value as a number of type ``target``; junk, NaN and blanks become NULL.

    Integer targets keep the whole part of the value (1.0 gives 1); whole-number text is read without
    passing through a double, so long identifiers keep every digit.  ``stripped`` says a text value
    has already had its edge white space removed.
    """
    value = as_double(c, source_type, stripped)
    if target == "double":
        return finite(value)
    if isinstance(source_type, (T.FloatType, T.DoubleType)):
        return finite(value).try_cast(target)
    if isinstance(source_type, T.NumericType):
        return c.try_cast(target)
    text = c if stripped and isinstance(source_type, T.StringType) else strip_space(c.cast("string"))
    # An infinite value has no whole part, so its cast gives NULL.
    return F.coalesce(text.try_cast(target), value.try_cast(target))


def is_unparsable(c: Column) -> Column:
    """True for a present raw text value that is not a decimal number."""
    text = strip_space(c)
    return (text != "") & ~text.rlike(DECIMAL_NUMBER)


def is_present(c: Column) -> Column:
    return c.isNotNull() & (strip_space(c) != "")


def code_text(c: Column, source_type: T.DataType, stripped: bool = False) -> Column:
    """A raw code as text without edge white space and one trailing '.0'; see :func:`present_code`."""
    if isinstance(source_type, (T.FloatType, T.DoubleType)):
        c = F.when(~F.isnan(c), c.cast("string"))
    text = c if stripped and isinstance(source_type, T.StringType) else strip_space(c.cast("string"))
    return F.regexp_replace(text, r"\.0$", "")


def present_code(text: Column) -> Column:
    """The code, or NULL for a token that means "missing"."""
    return F.when(~text.isin(*MISSING_CODE_TOKENS), text)


def normalize_code(c: Column, source_type: T.DataType, stripped: bool = False) -> Column:
    """Turn a raw code into text: strip white space, drop one trailing '.0', NULL for blanks.

    ``3.0`` gives ``'3'``; ``'1.00'`` and ``'01'`` are kept as they are; ``'nan'``, ``'None'``,
    ``''`` and a floating-point NaN become NULL.
    """
    return present_code(code_text(c, source_type, stripped))


def clean_text(c: Column, source_type: T.DataType) -> Column:
    """Free text or a label code carried as is, trimmed of white space."""
    return strip_space(c if isinstance(source_type, T.StringType) else c.cast("string"))
