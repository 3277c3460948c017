"""Data-quality rules: ranges, duplicate keys, orphan references, calendar
constraints, freshness, and the per-rule report.

Every check is a filter plus a grouped count, so it scales with the table
and never collects rows. Report samples are bounded: failing ids are first
reduced to one per hash bucket (at most ``SAMPLE_BUCKETS`` per rule), and
only those few are gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions import day_of_week_sun0, hour_start, normalize_route

SAMPLE_SIZE = 5
SAMPLE_BUCKETS = 64

# Bounds (inclusive) of the city box and of physically possible readings.
VEHICLE_RULES = [
    ("latitude_range", "latitude", 47.0, 48.0),
    ("longitude_range", "longitude", 18.5, 19.5),
    ("bearing_range", "bearing", 0, 360),
]
WEATHER_RULES = [
    ("temperature_range", "temperature_c", -50, 50),
    ("humidity_range", "humidity_pct", 0, 100),
    ("wind_range", "wind_speed_ms", 0, 50),
]


def out_of_range(col: str, low, high) -> Column:
    """True when the value is non-NULL and outside [low, high]; NULL passes."""
    c = F.col(col)
    return F.coalesce(c.isNotNull() & ~c.between(F.lit(low), F.lit(high)), F.lit(False))


def failed_rules(rules) -> Column:
    """Names of the failed rules, in rule order."""
    return F.array_compact(F.array(*[F.when(out_of_range(c, lo, hi), F.lit(name)) for name, c, lo, hi in rules]))


def range_check(df: DataFrame, id_col: str, rules, id_alias: str) -> DataFrame:
    """One row per row failing at least one rule, with the failed rule names."""
    return df.select(F.col(id_col).alias(id_alias), failed_rules(rules).alias("failed_rules")).where(
        F.size("failed_rules") > 0
    )


def check_vehicle_ranges(pings: DataFrame) -> DataFrame:
    return range_check(pings, "id", VEHICLE_RULES, "ping_id")


def check_weather_ranges(readings: DataFrame) -> DataFrame:
    return range_check(readings, "observation_id", WEATHER_RULES, "observation_id")


def check_unique(df: DataFrame, keys: Sequence[Column | str], check_name: str, table_name: str) -> DataFrame:
    """Keys held by more than one row, and the rows beyond one per key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("excess_rows"),
    ).select(F.lit(check_name).alias("check_name"), F.lit(table_name).alias("table_name"), "duplicate_keys", "excess_rows")


def check_references(values: DataFrame, reference: DataFrame, check_name: str) -> DataFrame:
    """Non-NULL ``value``s absent from ``reference`` (column ``value``),
    with how many rows hold each. The reference is a bounded dimension."""
    present = values.where(F.col("value").isNotNull())
    missing = present.join(F.broadcast(reference.select("value").distinct()), "value", "left_anti")
    return missing.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(check_name).alias("check_name"), "value", "rows"
    )


def check_constraints(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """Rows checked and failed by each rule, all in one scan. A rule is True for a good
    row; a NULL outcome fails."""
    failed = [F.count_if(~F.coalesce(ok, F.lit(False))).alias(name) for name, ok in rules.items()]
    counts = df.agg(F.count(F.lit(1)).alias("checked"), *failed)
    return counts.unpivot("checked", list(rules), "rule_name", "failed").select(
        "rule_name", F.lit(table_name).alias("table_name"), "checked", "failed"
    )


def vehicle_failures() -> list[tuple[str, Column]]:
    """Rules on pings, each with a column that is True on failure."""
    return [*((n, out_of_range(c, lo, hi)) for n, c, lo, hi in VEHICLE_RULES), ("vehicle_id_not_null", F.col("vehicle_id").isNull())]


def failures_by_date(pings: DataFrame, date: Column) -> DataFrame:
    """Per date: pings and how many fail each rule, one column a rule."""
    return pings.groupBy(date.alias("date")).agg(
        F.count(F.lit(1)).alias("checked"), *[F.count_if(failed).alias(name) for name, failed in vehicle_failures()]
    )


def in_range(col: str, low: int, high: int) -> Column:
    return F.col(col).between(low, high)


def check_future(df: DataFrame, time_col: str, subject: str, as_of) -> DataFrame:
    """Rows timed after ``as_of`` and the table's latest time."""
    return df.agg(
        F.count_if(F.col(time_col) > F.lit(as_of).cast("timestamp")).alias("flagged"),
        F.max(time_col).alias("latest_at"),
    ).select(F.lit("future_time").alias("check_name"), F.lit(subject).alias("subject"), "flagged", "latest_at")


def check_stale_stations(readings: DataFrame, as_of, max_age_hours: int = 2) -> DataFrame:
    """Per station: latest reading not after ``as_of``; flagged 1 when it
    is older than ``max_age_hours``."""
    t = F.lit(as_of).cast("timestamp")
    latest = readings.groupBy("location_code").agg(F.max(F.when(F.col("recorded_at") <= t, F.col("recorded_at"))).alias("latest_at"))
    bound = t - F.make_dt_interval(hours=F.lit(max_age_hours))
    return latest.select(
        F.lit("stale_weather").alias("check_name"),
        F.col("location_code").alias("subject"),
        F.when(F.col("latest_at") < bound, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("flagged"),
        "latest_at",
    )


def quality_report(df: DataFrame, table_name: str, id_col: str, rules: list[tuple[str, Column]], checked_at) -> DataFrame:
    """Per rule: passed and failed counts and a JSON array of up to 5
    failing ids (NULL when nothing fails). ``rules`` pairs a name with a
    column that is True on failure.

    Counts are one aggregation over the table (a count per rule, no row
    fan-out); only failing rows are expanded per rule, and they are reduced
    to one id per hash bucket before the few samples are gathered.
    """
    names = [n for n, _ in rules]
    flags = df.select(F.col(id_col).cast("string").alias("id"), *[F.coalesce(c, F.lit(False)).alias(n) for n, c in rules])
    counts = flags.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(n)).alias(n) for n in names]
    ).unpivot(["__rows"], names, "rule_name", "failed_count").select(
        "rule_name", (F.col("__rows") - F.col("failed_count")).alias("passed_count"), "failed_count"
    )
    failed = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]))
    failing = flags.select("id", F.explode(failed).alias("rule_name"))
    bucket = F.pmod(F.xxhash64("id"), F.lit(SAMPLE_BUCKETS))
    per_bucket = failing.groupBy("rule_name", bucket.alias("b")).agg(F.min("id").alias("id"))
    samples = per_bucket.groupBy("rule_name").agg(
        F.to_json(F.slice(F.sort_array(F.collect_list("id")), 1, SAMPLE_SIZE)).alias("sample_rows")
    )
    return counts.join(samples, "rule_name", "left").select(
        F.lit(table_name).alias("table_name"), "rule_name", "passed_count", "failed_count",
        F.when(F.col("failed_count") > 0, F.col("sample_rows")).alias("sample_rows"),
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    )


def vehicle_hour_key() -> list[Column]:
    return [F.col("vehicle_id"), hour_start("recorded_at")]


def route_values(pings: DataFrame) -> DataFrame:
    """Normalised feed route ids, '' left out."""
    v = normalize_route(F.col("route_id"))
    return pings.select(v.alias("value")).where(F.col("value") != "")


def weekday_matches(service_date: str, day_of_week: str) -> Column:
    return F.col(day_of_week) == day_of_week_sun0(F.col(service_date))
