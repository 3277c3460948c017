"""The whole warehouse load: dimensions with surrogate keys, and facts that
refer to them by those keys alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions import time_key
from citypulse.operators import dimensions, usage, weather
from citypulse.plans.defaults import DEFAULT_AS_OF
from citypulse.plans.store import Store
from citypulse.session import new_run_dir, use_utc
from citypulse.sources.tables import read_table

# Facts are partitioned by the calendar key of their day's first hour.
STAR_PARTITIONS = {"fact_usage": "day_key", "fact_weather": "day_key"}
STAR_COLUMNS = [
    "ping_id", "time_key", "date", "is_weekend", "route_key", "route_id", "route_name", "route_type", "stop_key",
    "stop_id", "stop_name", "weather_key", "weather_code", "description", "vehicle_id", "delay_seconds",
]


def _day_key(ts: str):
    return time_key(F.date_trunc("day", ts)).alias("day_key")


def load_dimensions(store: Store, landed: dict[str, DataFrame], facts: DataFrame, as_of: str) -> None:
    """Add new routes, stops, weather codes and hours; stored keys stay."""
    for name, build, table in (
        ("dim_route", dimensions.dim_route, "gtfs_routes"), ("dim_stop", dimensions.dim_stop, "gtfs_stops")
    ):
        store.overwrite(name, build(landed[table], store.read(name)))
    codes = dimensions.dim_weather_type(landed["weather_readings"], landed["weather_codes"], store.read("dim_weather_type"))
    store.overwrite("dim_weather_type", codes)
    store.insert_new("dim_time", dimensions.dim_time(landed["vehicle_pings"], as_of), ["time_key"])
    store.insert_new("dim_time", dimensions.calendar_rows(facts, "hour_ts"), ["time_key"])


def load_usage_facts(store: Store, pings: DataFrame) -> None:
    """Append the vehicle-hours not stored yet, keyed on time, route and stop."""
    routes, stops = store.read("dim_route"), store.read("dim_stop")
    stored = store.touched("fact_usage", pings.where(F.col("recorded_at").isNotNull()).select(_day_key("recorded_at")))
    if stored is not None:
        hours = store.read("dim_time").select("time_key", F.col("ts").alias("hour_ts"))
        stored = stored.join(hours, "time_key").select("ping_id", "vehicle_id", "hour_ts")
    new = usage.transport_usage(pings, routes, stops, stored)
    keyed = (
        dimensions.attach_time_key(new, store.read("dim_time"), "hour_ts")
        .join(routes.select("route_id", "route_key"), "route_id")
        .join(stops.select("stop_id", "stop_key"), "stop_id", "left")
    )
    store.append("fact_usage", keyed.select(
        "ping_id", "time_key", "route_key", "stop_key", "vehicle_id", "delay_seconds", _day_key("hour_ts")
    ))


def load_weather_facts(store: Store, facts: DataFrame) -> None:
    """Upsert the city's hourly weather, keyed on time and weather type."""
    codes = store.read("dim_weather_type").select("weather_code", "weather_key")
    keyed = dimensions.attach_time_key(facts, store.read("dim_time"), "hour_ts").join(codes, "weather_code", "left")
    store.merge("fact_weather", keyed.select("time_key", "weather_key", *weather.MEASURES, _day_key("hour_ts")), ["time_key", "day_key"])


def read_star(store: Store) -> DataFrame:
    """Every usage fact with the attributes its keys lead to."""
    hours = store.read("dim_time").select("time_key", "date", "is_weekend")
    observed = store.read("fact_weather").select("time_key", "weather_key")
    return (
        store.read("fact_usage")
        .join(hours, "time_key")
        .join(store.read("dim_route").select("route_key", "route_id", "route_name", "route_type"), "route_key")
        .join(store.read("dim_stop").select("stop_key", "stop_id", "stop_name"), "stop_key", "left")
        .join(observed, "time_key", "left")
        .join(store.read("dim_weather_type").select("weather_key", "weather_code", "description"), "weather_key", "left")
        .select(*STAR_COLUMNS)
    )


def star_schema_load(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Load the landed tables into the warehouse under ``folder`` (a new one by
    default) and return its usage facts joined back to their dimensions. A
    repeated run over the same tables changes nothing."""
    use_utc(spark)
    store = Store(spark, folder or new_run_dir(spark, "star"), STAR_PARTITIONS)
    names = ("vehicle_pings", "gtfs_routes", "gtfs_stops", "weather_readings", "weather_codes")
    landed = {name: read_table(spark, data_dir, name) for name in names}
    facts = weather.city_hours(weather.weather_facts(landed["weather_readings"]))
    load_dimensions(store, landed, facts, as_of)
    load_usage_facts(store, landed["vehicle_pings"])
    load_weather_facts(store, facts)
    return read_star(store)
