"""Transit dashboard jobs over a folder of landed tables. Each takes
``(spark, data_dir)`` and returns the dashboard's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from citypulse.operators import dashboards
from citypulse.plans.defaults import DEFAULT_TARGET_DATE
from citypulse.plans.kept import history_dates, hourly_performance, kept_warehouse, usage_facts, usage_summary
from citypulse.plans.usage_load import route_dim, stop_dim
from citypulse.session import use_utc
from citypulse.sources.tables import read_table

# Week drilled into by the route slice: Monday 2026-03-09 up to Monday 2026-03-16.
SLICE_START = "2026-03-09"
SLICE_END = "2026-03-16"
# Weeks compared with each other.
FIRST_WEEK = ("2026-03-09", "2026-03-16")
SECOND_WEEK = ("2026-03-16", "2026-03-23")


def active_vehicles_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.active_vehicles_now(usage_summary(spark, data_dir))


def active_routes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.active_routes_by_day(usage_summary(spark, data_dir))


def vehicles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.vehicles_by_hour(kept_warehouse(spark, data_dir).read("usage_hours"))


def top_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return dashboards.top_routes(kept_warehouse(spark, data_dir).read("usage_days"), k)


def route_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.route_type_distribution(usage_summary(spark, data_dir), route_dim(spark, data_dir))


def speed_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return dashboards.speed_by_route_hour(read_table(spark, data_dir, "vehicle_pings"))


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.delay_by_route(usage_summary(spark, data_dir))


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.usage_trend(usage_summary(spark, data_dir))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.weekday_vs_weekend(usage_summary(spark, data_dir))


def period_comparison(
    spark: SparkSession, data_dir: str, first: tuple[str, str] = FIRST_WEEK, second: tuple[str, str] = SECOND_WEEK
) -> DataFrame:
    """Each route's usage in two date ranges, read from the stored usage facts."""
    return dashboards.period_comparison(usage_facts(spark, data_dir), first, second)


def busiest_stops(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return dashboards.busiest_stops(usage_facts(spark, data_dir), stop_dim(spark, data_dir), k)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.hourly_heatmap(usage_summary(spark, data_dir))


def dashboard_slice(
    spark: SparkSession, data_dir: str, start: str = SLICE_START, end: str = SLICE_END, route_id: str | Column | None = None
) -> DataFrame:
    """Usage rows of one route, the busiest by default, from ``start`` up to ``end``."""
    if route_id is None:
        route_id = dashboards.busiest_route(usage_summary(spark, data_dir))
    return dashboards.dashboard_slice(usage_facts(spark, data_dir, (start, end)), route_dim(spark, data_dir), route_id)


def approx_route_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.approx_route_unique_vehicles(usage_facts(spark, data_dir))


def approx_active_vehicles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.approx_active_vehicles_by_hour(usage_facts(spark, data_dir))


def route_history_profile(spark: SparkSession, data_dir: str, target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    return dashboards.route_history_profile(hourly_performance(spark, data_dir, history_dates(target_date)), target_date)
