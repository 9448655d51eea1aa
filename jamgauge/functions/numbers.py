"""Missing-value handling and exact decimal rounding for doubles."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnan, rint, signum, when

# Doubles of this magnitude or greater have no fractional part.
_INTEGRAL_FLOAT_THRESHOLD = float(2**52)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite. Nulls are preserved."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null."""
    return when(~isnan(col_name), col(col_name))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to [lower, upper]. Nulls are preserved."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value half to even. Supports up to six decimal places.

    Spark's `round` and `bround` use the shortest decimal representation, so they treat 0.1125 as
    a tie even though the double is slightly larger. This function breaks apparent ties using the
    floating-point error from scaling, recovered exactly by splitting the value into high and low
    parts.
    """
    scale = float(10**decimals)
    scaled = value * scale
    high_part = value.cast("float").cast("double")
    error = (high_part * scale - scaled) + (value - high_part) * scale
    return (
        when(F.abs(scaled) >= _INTEGRAL_FLOAT_THRESHOLD, value)
        .when(
            F.abs(scaled - rint(scaled)) == 0.5,
            rint(scaled + signum(error) / 2) / scale,
        )
        .otherwise(rint(scaled) / scale)
    )


def format_fixed(value: Column, decimals: int) -> Column:
    """Format the value with exactly `decimals` places. Null and NaN become an empty string."""
    return (
        when(
            is_finite(value),
            format_string(f"%.{decimals}f", round_exact(value, decimals)),
        )
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .otherwise("")
    )
