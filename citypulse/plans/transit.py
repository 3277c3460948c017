"""Transit jobs over a folder of landed tables: dimensions, usage facts,
route performance and their warehouse loads.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
Functions that maintain a table write it under a fresh run folder of the
warehouse and return the stored rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import dimensions, gaps, performance, rollups, trips, usage
from citypulse.plans.defaults import DEFAULT_AS_OF
from citypulse.plans.kept import hourly_performance, usage_facts, usage_summary
from citypulse.plans.store import Store
from citypulse.plans.usage_load import (
    USAGE_PARTITIONS,
    batch_hours,
    load_usage,
    refresh_hourly_performance,
    route_dim,
    run_realtime_load,
    stop_dim,
)
from citypulse.session import new_run_dir, use_utc
from citypulse.sources.tables import read_table
# Week searched for missing service.
GAP_WEEK = ("2026-03-23", "2026-03-30")
# Time column of each feed, and the seconds in which a delivery is due.
FEEDS = {
    "vehicle_pings": ("recorded_at", 600),
    "vehicle_polls": ("received_at", 600),
    "weather_payloads": ("received_at", 3600),
}

# --- dimensions ---------------------------------------------------------------

def route_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route dimension of the staged loads, upserted into the route table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "routes"))
    staged = read_table(spark, data_dir, "gtfs_routes")
    # all staged loads at once: first-load and latest-load attributes per route
    store.overwrite("dim_route", dimensions.dim_route(staged, store.read("dim_route")))
    return store.read("dim_route").select(*dimensions.ROUTE_DIM_COLUMNS)


def stop_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop dimension of the staged loads, upserted into the stop table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "stops"))
    staged = read_table(spark, data_dir, "gtfs_stops")
    store.overwrite("dim_stop", dimensions.dim_stop(staged, store.read("dim_stop")))
    return store.read("dim_stop").select(*dimensions.STOP_DIM_COLUMNS)


def time_dimension_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Calendar of every ping hour plus the 217-hour spine around ``as_of``,
    inserted into the calendar table (existing hours win)."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "calendar"))
    pings = read_table(spark, data_dir, "vehicle_pings")
    store.insert_new("dim_time", dimensions.dim_time(pings, as_of), ["time_key"])
    return store.read("dim_time").select(*dimensions.TIME_DIM_COLUMNS)


def weather_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-type dimension of the observed codes, inserted into its table."""
    store = Store(spark, new_run_dir(spark, "weather-types"))
    dim = dimensions.dim_weather_type(
        read_table(spark, data_dir, "weather_readings"), read_table(spark, data_dir, "weather_codes")
    )
    store.insert_new("dim_weather_type", dim, ["weather_code"])
    return store.read("dim_weather_type")


# --- usage --------------------------------------------------------------------

def nearest_stop_match(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return usage.nearest_stop_match(read_table(spark, data_dir, "vehicle_pings"), stop_dim(spark, data_dir))


def transport_events_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transport layer appended to its date-partitioned table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "events"), USAGE_PARTITIONS)
    rows = usage.transport_events(read_table(spark, data_dir, "vehicle_pings"), stop_dim(spark, data_dir))
    store.append("transport_events", rows.withColumn("date", F.to_date("recorded_at")))
    return store.read("transport_events").drop("date")


def realtime_vehicle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll-to-performance job over all staged pings; returns the hourly
    route performance table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "realtime"), USAGE_PARTITIONS)
    run_realtime_load(store, read_table(spark, data_dir, "vehicle_pings"), route_dim(spark, data_dir), stop_dim(spark, data_dir))
    return store.read("fact_route_performance").select(*performance.HOURLY_COLUMNS)


def transport_usage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage facts of all landed pings, appended to the usage table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "usage"), USAGE_PARTITIONS)
    load_usage(store, read_table(spark, data_dir, "vehicle_pings"), route_dim(spark, data_dir), stop_dim(spark, data_dir))
    return store.read("fact_transport_usage").select(*usage.USAGE_COLUMNS)


def route_performance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly route performance of the landed pings, upserted on hour and route."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "performance"), USAGE_PARTITIONS)
    pings = read_table(spark, data_dir, "vehicle_pings")
    load_usage(store, pings, route_dim(spark, data_dir), stop_dim(spark, data_dir))
    refresh_hourly_performance(store, batch_hours(pings))
    return store.read("fact_route_performance").select(*performance.HOURLY_COLUMNS)


def route_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily route KPIs of every date, upserted into the daily table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "daily"), USAGE_PARTITIONS)
    daily = rollups.daily_performance(usage_summary(spark, data_dir))
    store.merge("fact_route_performance_daily", daily, ["kpi_date", "route_id"])
    return store.read("fact_route_performance_daily").select(*performance.DAILY_COLUMNS)


def route_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format daily route KPIs; replaces route rows of the refreshed
    dates in the KPI table and leaves weather rows alone."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "kpi"), USAGE_PARTITIONS)
    daily = rollups.daily_performance(usage_summary(spark, data_dir))
    rows = performance.route_kpi_daily(daily).checkpoint(eager=True)
    refreshed = [r[0] for r in rows.select("kpi_date").distinct().collect()]
    store.replace("kpi_daily", rows, F.col("kpi_date").isin(refreshed) & F.col("route_id").isNotNull())
    return store.read("kpi_daily").select(*performance.KPI_COLUMNS).where(F.col("route_id").isNotNull())


def delay_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route-hour's delay scored against the route's week before it."""
    return performance.delay_anomalies(hourly_performance(spark, data_dir))


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle reached a stop and when it was last seen there."""
    use_utc(spark)
    return usage.stop_visits(read_table(spark, data_dir, "vehicle_pings"), stop_dim(spark, data_dir))


def trip_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle trip ran, how far and how fast."""
    use_utc(spark)
    return trips.vehicle_trips(read_table(spark, data_dir, "vehicle_pings"))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the vehicles of each route reach each stop, and the wait that follows."""
    visits = stop_visits(spark, data_dir)
    return trips.headway_regularity(visits, read_table(spark, data_dir, "vehicle_pings"), route_dim(spark, data_dir))


def route_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every route over the timetable loads, stored apart from the
    route dimension, which only knows the latest."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "route-versions"))
    store.overwrite("route_versions", dimensions.route_versions(read_table(spark, data_dir, "gtfs_routes")))
    return store.read("route_versions")


def dashboard_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the kept warehouse up to date and return its usage summary."""
    summary = usage_summary(spark, data_dir)
    return summary.select("grain", "period_start", "route_id", "events", "vehicles", rollups.mean_delay().alias("avg_delay_seconds"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.load_summary(usage_summary(spark, data_dir))


def service_gap_report(spark: SparkSession, data_dir: str, start: str = GAP_WEEK[0], end: str = GAP_WEEK[1]) -> DataFrame:
    """Hours in which a route that regularly runs at that time showed no vehicle, from
    the stored facts of these dates and of the three weeks before."""
    earlier = F.lit(start).cast("timestamp") - F.make_dt_interval(days=F.lit(21))
    return gaps.service_gaps(usage_facts(spark, data_dir, (earlier, F.lit(end))), route_dim(spark, data_dir), start, end)


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a feed delivered nothing although it was due."""
    use_utc(spark)
    feeds = [
        read_table(spark, data_dir, name).select(F.lit(name).alias("feed"), F.col(time).alias("at"), F.lit(every).alias("every"))
        for name, (time, every) in FEEDS.items()
    ]
    return gaps.feed_gaps(functools.reduce(DataFrame.unionByName, feeds))
