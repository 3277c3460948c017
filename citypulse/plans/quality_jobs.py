"""Data-quality jobs over a folder of landed tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import dimensions, quality
from citypulse.plans.defaults import DEFAULT_AS_OF
from citypulse.plans.store import Store
from citypulse.plans.transit import route_dim
from citypulse.session import new_run_dir, use_utc
from citypulse.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def vehicle_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_vehicle_ranges(read_table(spark, data_dir, "vehicle_pings"))


def weather_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_weather_ranges(read_table(spark, data_dir, "weather_readings"))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate natural keys of six tables."""
    use_utc(spark)

    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return _union([
        quality.check_unique(t("vehicle_pings").where(F.col("vehicle_id").isNotNull()), quality.vehicle_hour_key(),
                             "vehicle_hour", "vehicle_pings"),
        quality.check_unique(t("weather_readings"), ["location_code", "recorded_at"], "observation", "weather_readings"),
        quality.check_unique(t("gtfs_routes").where(F.col("route_id").isNotNull()), ["loaded_at", "route_id"],
                             "route_load", "gtfs_routes"),
        quality.check_unique(t("gtfs_stops").where(F.col("stop_id").isNotNull()), ["loaded_at", "stop_id"],
                             "stop_load", "gtfs_stops"),
        quality.check_unique(t("forecast_history"), ["forecast_date", "route_id", "hour"], "forecast", "forecast_history"),
        quality.check_unique(t("demand_training"), ["service_date", "route_id", "hour"], "training", "demand_training"),
    ])


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference values without a dimension row, with how many rows hold each."""
    routes = route_dim(spark, data_dir).select(F.col("route_id").alias("value"))
    stops = read_table(spark, data_dir, "gtfs_stops")
    codes = read_table(spark, data_dir, "weather_codes").select(F.col("weather_code").alias("value"))
    return _union([
        quality.check_references(quality.route_values(read_table(spark, data_dir, "vehicle_pings")), routes, "ping_route"),
        quality.check_references(read_table(spark, data_dir, "forecast_history").select(F.col("route_id").alias("value")),
                                 routes, "forecast_route"),
        quality.check_references(read_table(spark, data_dir, "demand_training").select(F.col("route_id").alias("value")),
                                 routes, "training_route"),
        quality.check_references(read_table(spark, data_dir, "weather_readings").select(F.col("weather_code").alias("value")),
                                 codes, "reading_code"),
        quality.check_references(stops.select(F.col("parent_station").alias("value")).where(F.col("value") != ""),
                                 stops.select(F.col("stop_id").alias("value")), "stop_parent"),
    ])


def calendar_constraint_check(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Range and not-null rules over the training export, the forecasts and
    the calendar dimension."""
    use_utc(spark)
    train = read_table(spark, data_dir, "demand_training")
    forecasts = read_table(spark, data_dir, "forecast_history")
    cal = dimensions.dim_time(read_table(spark, data_dir, "vehicle_pings"), as_of)
    r = quality.in_range
    return _union([
        quality.check_constraints(train, "demand_training", {
            "hour_range": r("hour", 0, 23),
            "weekday_range": r("day_of_week", 0, 6),
            "month_range": r("month", 1, 12),
            "weekend_flag": F.col("is_weekend").isin(0, 1),
            "holiday_flag": F.col("is_holiday").isin(0, 1),
            "weekday_matches_date": quality.weekday_matches("service_date", "day_of_week"),
        }),
        quality.check_constraints(forecasts, "forecast_history", {"forecast_hour_range": r("hour", 0, 23)}),
        quality.check_constraints(cal, "time_dimension", {
            "calendar_ranges": r("hour", 0, 23) & r("day_of_week", 0, 6) & r("week", 1, 53) & r("month", 1, 12),
        }),
    ])


def freshness_check(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, max_age_hours: int = 2) -> DataFrame:
    """Future timestamps per landing table and stale weather stations."""
    use_utc(spark)

    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return _union([
        quality.check_future(t("vehicle_pings"), "recorded_at", "vehicle_pings", as_of),
        quality.check_future(t("weather_readings"), "recorded_at", "weather_readings", as_of),
        quality.check_future(t("vehicle_polls"), "received_at", "vehicle_polls", as_of),
        quality.check_future(t("weather_payloads"), "received_at", "weather_payloads", as_of),
        quality.check_stale_stations(t("weather_readings"), as_of, max_age_hours),
    ])


def report_rows(pings: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    weather_rules = [(n, quality.out_of_range(c, lo, hi)) for n, c, lo, hi in quality.WEATHER_RULES]
    weather_rules.append(("weather_code_not_null", F.col("weather_code").isNull()))
    return quality.quality_report(pings, "vehicle_pings", "id", quality.vehicle_failures(), as_of).unionByName(
        quality.quality_report(readings, "weather_readings", "observation_id", weather_rules, as_of)
    )


def data_quality_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-rule results appended to the quality results table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "quality"))
    rows = report_rows(read_table(spark, data_dir, "vehicle_pings"), read_table(spark, data_dir, "weather_readings"), as_of)
    store.append("data_quality_results", rows)
    return store.read("data_quality_results")
