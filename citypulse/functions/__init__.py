"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from citypulse.functions.calendar import (
    day_of_week_sun0,
    hour_of,
    hour_start,
    iso_week,
    is_weekend_day,
    time_key,
    utc_date,
)
from citypulse.functions.numbers import (
    convert_speed,
    exact_mean,
    parse_number,
    round_half_up,
    to_micro_degrees,
)
from citypulse.functions.text import normalize_route, strip_token

__all__ = [
    "convert_speed",
    "day_of_week_sun0",
    "exact_mean",
    "hour_of",
    "hour_start",
    "iso_week",
    "is_weekend_day",
    "normalize_route",
    "parse_number",
    "round_half_up",
    "strip_token",
    "time_key",
    "to_micro_degrees",
    "utc_date",
]
