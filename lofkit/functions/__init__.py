"""Column expressions shared by the operators."""

from lofkit.functions.numeric import (
    DECIMAL_CELL,
    all_finite,
    ieee_divide,
    inf,
    is_finite,
    nan,
    no_negative_zero,
)

__all__ = [
    "DECIMAL_CELL",
    "all_finite",
    "ieee_divide",
    "inf",
    "is_finite",
    "nan",
    "no_negative_zero",
]
