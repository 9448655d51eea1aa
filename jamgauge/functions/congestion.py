"""Column expressions for speed ratio, congestion level, vehicle estimates and map markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    element_at,
    lit,
    try_divide,
    when,
)

from jamgauge.functions.numbers import clamp
from jamgauge.rules import (
    DOT_STYLES,
    MIN_VEHICLES,
    HIGH,
    LEVELS,
    LOW,
    MEDIUM,
    MAX_VEHICLES,
    THRESHOLDS,
    UNKNOWN_DOT_STYLE,
    Thresholds,
)


def speed_ratio(current: Column, freeflow: Column) -> Column:
    """Return current / free-flow speed clamped to [0, 1], or 1 if `freeflow` is not positive."""
    return when(freeflow > 0, clamp(try_divide(current, freeflow), 0.0, 1.0)).otherwise(
        1.0
    )


def estimated_vehicles(ratio: Column) -> Column:
    """Estimate the vehicle count from an unrounded speed ratio, truncating to an integer."""
    return (MIN_VEHICLES + (1 - ratio) * (MAX_VEHICLES - MIN_VEHICLES)).cast("int")


def congestion_level(
    speed: Column, ratio: Column, thresholds: Thresholds = THRESHOLDS
) -> Column:
    """Return the more severe of the speed and ratio levels. Null and NaN trigger no threshold."""
    return (
        when((speed < thresholds.high_speed) | (ratio < thresholds.high_ratio), HIGH)
        .when(
            (speed < thresholds.medium_speed) | (ratio < thresholds.medium_ratio),
            MEDIUM,
        )
        .otherwise(LOW)
    )


def is_high(level_col: str = "congestion_level") -> Column:
    """Return whether the level equals HIGH, using a null-safe comparison."""
    return col(level_col).eqNullSafe(HIGH)


def level_counts(level_col: str = "congestion_level") -> list[Column]:
    """Return the n_high, n_medium and n_low aggregates. Other levels are not counted."""
    return [
        count_if(col(level_col) == level).alias(f"n_{level.lower()}")
        for level in LEVELS
    ]


def level_code(level_col: str = "congestion_level") -> Column:
    """Encode the level as 1, 2 or 3 in LEVELS order, or 0 if unknown. Nulls are preserved.

    Spark uses hash aggregation for fixed-width values but needs sort aggregation for strings.
    """
    code = when(col(level_col).isNull(), None)
    for ordinal, level in enumerate(LEVELS, start=1):
        code = code.when(col(level_col) == level, ordinal)
    return code.otherwise(0)


def level_name(code: Column) -> Column:
    """Decode a `level_code` value for one of the three known levels."""
    return element_at(lit(list(LEVELS)), code)


def marker_style(level: Column) -> list[Column]:
    """Return the color_r, color_g, color_b and radius columns for a level's map marker."""
    return [
        coalesce(
            *[
                when(level == known_level, style[index])
                for known_level, style in DOT_STYLES.items()
            ],
            lit(UNKNOWN_DOT_STYLE[index]),
        ).alias(name)
        for index, name in enumerate(("color_r", "color_g", "color_b", "radius"))
    ]
