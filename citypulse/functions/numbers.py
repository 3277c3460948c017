"""Numeric helpers: exact rounding, tolerant parsing and fixed-point
coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, scale: int, precision: int, in_scale: int = 20) -> Column:
    """Round half away from zero to ``scale`` places into decimal(precision, scale).

    The value is first taken as an exact decimal, so binary doubles such as
    2.675 do not round the wrong way; unrepresentable values become NULL.
    """
    exact = c.try_cast(f"decimal(38,{in_scale})")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def parse_number(text: Column, strip: str = ",") -> Column:
    """Text to double after removing thousands separators; NULL when
    unreadable. ``'1,234'`` gives 1234.0."""
    return F.replace(text, F.lit(strip), F.lit("")).try_cast("double")


def to_micro_degrees(c: Column) -> Column:
    """A decimal(9,6) coordinate as an exact integer count of micro-degrees."""
    return (c * F.lit(1_000_000)).cast("bigint")


def exact_mean(total: Column, count: Column) -> Column:
    """sum / count as a double, NULL for an empty group."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


# Metres per second in one unit, as exact fractions (numerator, denominator).
SPEED_UNITS = {"m/s": (1, 1), "km/h": (10, 36), "mph": (44704, 100000)}


def convert_speed(c: Column, source_unit: str, target_unit: str, scale: int = 2, precision: int = 7) -> Column:
    """A speed from one unit to another (m/s, km/h, mph): multiplied and
    divided by exact integers, then rounded half away from zero to ``scale``
    places. 8.5 m/s -> 30.60 km/h."""
    sn, sd = SPEED_UNITS[source_unit]
    tn, td = SPEED_UNITS[target_unit]
    scaled = c.cast("decimal(20,6)") * F.lit(sn * td).cast("decimal(20,0)") / F.lit(sd * tn).cast("decimal(20,0)")
    return round_half_up(scaled, scale, precision, 12)
