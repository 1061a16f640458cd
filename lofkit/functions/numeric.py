"""Numeric column helpers with IEEE semantics.

Spark 4 runs in ANSI mode, where ``x / 0.0`` raises and ``try_divide`` returns null. The LOF
formulas need IEEE results instead: a positive number over zero is Infinity and
Infinity over Infinity is NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def inf() -> Column:
    """A positive infinity literal."""
    return F.lit(float("inf"))


def nan() -> Column:
    """A NaN literal."""
    return F.lit(float("nan"))


# A decimal number cell: optional ASCII spaces/tabs, optional sign, digits with an optional
# point (or a point followed by digits), an optional exponent, optional spaces/tabs.
DECIMAL_CELL = r"^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$"


def ieee_divide(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE rules for a zero divisor (never raises)."""
    return (
        F.when(den == 0, F.when(num > 0, inf()).when(num < 0, -inf()).otherwise(nan()))
        .otherwise(num / den)
    )


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != inf())


def all_finite(arr: Column) -> Column:
    """True when every element of an array is non-null and finite (true for an empty array)."""
    return F.forall(arr, lambda x: is_finite(x))


def no_negative_zero(arr: Column) -> Column:
    """Maps -0.0 to 0.0 inside an array so equal vectors group together."""
    return F.transform(arr, lambda x: x + F.lit(0.0))
