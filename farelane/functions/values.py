"""Value cleanup: non-finite doubles and the text tokens that mean 'missing'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a feed writes for a missing value.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "#N/A", "None")

# A plain decimal number, optionally signed, with optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
WHOLE_TEXT = r"^[+-]?\d+\z"
INFINITIES = ("inf", "-inf")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def finite_or_null(col: str | Column) -> Column:
    """The double value when it is finite; null for NaN, +Infinity and -Infinity."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_missing_token(col: str | Column) -> Column:
    """True for null text and for the feed's missing-value tokens."""
    c = _c(col)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def to_decimal(col: str | Column) -> Column:
    """Text to double: decimal numbers and +-inf parse, anything else is null."""
    c = _c(col)
    return (
        F.when(is_missing_token(c), F.lit(None).cast("double"))
        .when(c.rlike(DECIMAL_TEXT), c.cast("double"))
        .when(c.isin(*INFINITIES), F.when(c.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def to_integral(col: str | Column) -> Column:
    """Text to bigint: integral numbers, also written as ``1.0``; anything else is null."""
    c, value = _c(col), to_decimal(col)
    # Whole numbers are read as such: a double holds only 53 bits of them.
    whole = F.when(c.rlike(WHOLE_TEXT), c.try_cast("bigint"))
    # The bound check comes first so that the cast can never overflow under ANSI mode.
    in_range = F.abs(value) < F.lit(9.2e18)
    return F.coalesce(whole, F.when(in_range, F.when(value == F.floor(value), value.cast("bigint"))))
