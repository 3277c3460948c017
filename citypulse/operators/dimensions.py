"""Dimensions of the star schema: route, stop, calendar hour and weather type.

Timetable and weather-code dimensions are bounded by the size of one city's
feed, so they are small enough to broadcast into fact joins. Surrogate keys
are assigned once and never change (``assign_keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.functions import (
    day_of_week_sun0,
    hour_start,
    is_weekend_day,
    iso_week,
    round_half_up,
    time_key,
)
from citypulse.operators.tables import assign_keys

UNKNOWN_ROUTE = "UNKNOWN"

ROUTE_DIM_COLUMNS = ["route_key", "route_id", "route_name", "agency_id", "route_type", "valid_from", "valid_to"]
STOP_DIM_COLUMNS = ["stop_key", "stop_id", "stop_name", "latitude", "longitude", "zone"]
TIME_DIM_COLUMNS = [
    "time_key", "ts", "date", "hour", "day_of_week", "week", "month", "year", "is_weekend", "is_holiday",
]


def _latest_row_per_load(staged: DataFrame, natural_key: str, payload_cols: list[str]) -> DataFrame:
    """Within one load, repeated lines of a key: the greatest row_id wins."""
    return (
        staged.groupBy(natural_key, "loaded_at")
        .agg(F.max_by(F.struct(*payload_cols), F.col("row_id")).alias("v"))
        .select(natural_key, "loaded_at", "v.*")
    )


def routes_per_load(staged_routes: DataFrame) -> DataFrame:
    """One row per route and load. Name is the long name, or the short name when
    the long one is NULL ('' is kept); the type is the text read as an integer
    and written back as text."""
    return _latest_row_per_load(
        staged_routes.where(F.col("route_id").isNotNull()),
        "route_id",
        ["agency_id", "route_short_name", "route_long_name", "route_type"],
    ).select(
        "route_id",
        "loaded_at",
        "agency_id",
        F.coalesce("route_long_name", "route_short_name").alias("route_name"),
        F.col("route_type").try_cast("int").cast("string").alias("route_type"),
    )


def route_rows(staged_routes: DataFrame) -> DataFrame:
    """One row per route of the staged loads: agency and valid_from from the
    first load holding it, name and type from the latest one."""
    return routes_per_load(staged_routes).groupBy("route_id").agg(
        F.min_by(F.struct("agency_id", "loaded_at"), F.col("loaded_at")).alias("first"),
        F.max_by(F.struct("route_name", "route_type"), F.col("loaded_at")).alias("last"),
    ).select(
        "route_id",
        F.col("last.route_name").alias("route_name"),
        F.col("first.agency_id").alias("agency_id"),
        F.col("last.route_type").alias("route_type"),
        F.to_date("first.loaded_at").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )


def route_versions(staged_routes: DataFrame) -> DataFrame:
    """Versions of each route over the timetable loads: runs of consecutive
    loads that hold it with the same agency, name and type. ``valid_to`` is the
    date of the load that changed or dropped it, NULL for a current version."""
    # one row per timetable load, so these windows are tiny
    by_time = Window.orderBy("loaded_at")
    loads = staged_routes.select("loaded_at").distinct().select(
        "loaded_at", F.row_number().over(by_time).alias("load"), F.lead("loaded_at").over(by_time).alias("next_load")
    )
    attributes = F.struct("agency_id", "route_name", "route_type")
    in_order = Window.partitionBy("route_id").orderBy("load")
    goes_on = (F.lag("load").over(in_order) + 1 == F.col("load")) & F.lag(attributes).over(in_order).eqNullSafe(attributes)
    rows = routes_per_load(staged_routes).join(loads, "loaded_at").withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return rows.withColumn("version", F.sum("starts").over(in_order).cast("int")).groupBy("route_id", "version").agg(
        F.min_by(attributes, F.col("load")).alias("a"),
        F.to_date(F.min("loaded_at")).alias("valid_from"),
        F.to_date(F.max_by("next_load", "load")).alias("valid_to"),
    ).select("route_id", "version", "a.agency_id", "a.route_name", "a.route_type", "valid_from", "valid_to")


def unknown_route(spark: SparkSession) -> DataFrame:
    """The catch-all route that unmatched pings point to, with key 0."""
    return spark.createDataFrame(
        [(0, UNKNOWN_ROUTE, None, None, None, None, None)],
        "route_key bigint, route_id string, route_name string, agency_id string, "
        "route_type string, valid_from date, valid_to date",
    )


def dim_route(staged_routes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Route dimension after applying the staged loads.

    Stored routes keep key, agency and valid_from; a reload updates name and
    type only. Routes dropped by a later feed stay. The UNKNOWN route has key 0.
    """
    spark = staged_routes.sparkSession
    incoming = route_rows(staged_routes)
    if existing is None:
        existing = unknown_route(spark)
    elif existing.where(F.col("route_id") == UNKNOWN_ROUTE).isEmpty():
        existing = existing.unionByName(unknown_route(spark))
    upd = incoming.select(
        "route_id", F.lit(True).alias("__hit"), F.col("route_name").alias("n_name"), F.col("route_type").alias("n_type")
    )
    kept = existing.join(upd, "route_id", "left").select(
        "route_key",
        "route_id",
        F.when(F.col("__hit"), F.col("n_name")).otherwise(F.col("route_name")).alias("route_name"),
        "agency_id",
        F.when(F.col("__hit"), F.col("n_type")).otherwise(F.col("route_type")).alias("route_type"),
        "valid_from",
        "valid_to",
    )
    added = assign_keys(existing, incoming, "route_id", "route_key")
    return kept.unionByName(added.select(*ROUTE_DIM_COLUMNS))


def stop_rows(staged_stops: DataFrame) -> DataFrame:
    """One row per boarding stop of the staged loads, attributes from its
    latest qualifying load. Coordinates: text read as a number and rounded
    half away from zero to 6 places; blank or unreadable text gives NULL."""
    boarding = staged_stops.where(
        F.col("stop_id").isNotNull()
        & (F.col("location_type").isNull() | F.col("location_type").isin("", "0"))
    )
    per_load = _latest_row_per_load(boarding, "stop_id", ["stop_name", "stop_lat", "stop_lon", "zone_id"])
    return per_load.groupBy("stop_id").agg(
        F.max_by(F.struct("stop_name", "stop_lat", "stop_lon", "zone_id"), F.col("loaded_at")).alias("last"),
    ).select(
        "stop_id",
        F.col("last.stop_name").alias("stop_name"),
        round_half_up(F.col("last.stop_lat"), 6, 9).alias("latitude"),
        round_half_up(F.col("last.stop_lon"), 6, 9).alias("longitude"),
        F.col("last.zone_id").alias("zone"),
    )


def dim_stop(staged_stops: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Stop dimension after applying the staged loads: stored stops keep
    their key, a reload updates name, coordinates and zone; stops are never
    removed."""
    incoming = stop_rows(staged_stops)
    if existing is None:
        return assign_keys(None, incoming, "stop_id", "stop_key").select(*STOP_DIM_COLUMNS)
    upd = incoming.select(
        "stop_id",
        F.lit(True).alias("__hit"),
        *[F.col(c).alias(f"n_{c}") for c in ("stop_name", "latitude", "longitude", "zone")],
    )
    kept = existing.join(upd, "stop_id", "left").select(
        "stop_key",
        "stop_id",
        *[
            F.when(F.col("__hit"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
            for c in ("stop_name", "latitude", "longitude", "zone")
        ],
    )
    added = assign_keys(existing, incoming, "stop_id", "stop_key")
    return kept.unionByName(added.select(*STOP_DIM_COLUMNS))


def calendar_rows(hours: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Calendar attributes of distinct hour starts (Sunday = 0 weekdays)."""
    h = hours.select(hour_start(F.col(ts_col)).alias("ts")).distinct()
    d = F.to_date("ts")
    return h.select(
        time_key("ts").alias("time_key"),
        "ts",
        d.alias("date"),
        F.hour("ts").cast("smallint").alias("hour"),
        day_of_week_sun0(d).cast("smallint").alias("day_of_week"),
        iso_week(d).cast("smallint").alias("week"),
        F.month(d).cast("smallint").alias("month"),
        F.year(d).cast("smallint").alias("year"),
        is_weekend_day(d).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def hour_spine(spark: SparkSession, as_of, days_back: int = 7, days_forward: int = 2) -> DataFrame:
    """Every hour from as_of's hour minus ``days_back`` days to plus
    ``days_forward`` days, both ends included (217 hours by default)."""
    n = (days_back + days_forward) * 24 + 1
    start = F.date_trunc("hour", F.lit(as_of).cast("timestamp")) - F.make_interval(days=F.lit(days_back))
    return spark.range(n).select(
        (start + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("ts")
    )


def dim_time(
    observed: DataFrame | None,
    as_of=None,
    time_col: str = "recorded_at",
    days_back: int = 7,
    days_forward: int = 2,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Calendar rows for every observed hour of ``time_col`` plus the spine
    around ``as_of``; each hour once."""
    parts = []
    if observed is not None:
        spark = observed.sparkSession
        parts.append(observed.select(F.col(time_col).alias("ts")).where(F.col("ts").isNotNull()))
    if as_of is not None:
        parts.append(hour_spine(spark, as_of, days_back, days_forward))
    hours = parts[0]
    for p in parts[1:]:
        hours = hours.unionByName(p)
    return calendar_rows(hours)


def dim_weather_type(readings: DataFrame, labels: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Weather-type dimension: every observed non-NULL code with the label's
    description and severity (NULL when unlabelled); codes only the label
    table holds give no row. Stored keys never change."""
    codes = readings.select("weather_code").where(F.col("weather_code").isNotNull()).distinct()
    # weather_codes is a fixed lookup of a few dozen labels
    labelled = codes.join(F.broadcast(labels.select("weather_code", "description", "severity")), "weather_code", "left")
    added = assign_keys(existing, labelled, "weather_code", "weather_key").select(
        "weather_key", "weather_code", "description", F.col("severity").cast("smallint").alias("severity")
    )
    return added if existing is None else existing.unionByName(added)


def attach_time_key(pings: DataFrame, dim_time: DataFrame, time_col: str = "recorded_at") -> DataFrame:
    """Inner join on the hour of ``time_col``: adds ``time_key``; pings
    whose hour is not in the calendar are dropped. The calendar is a
    bounded dimension (hours of the retained history), broadcast."""
    cal = F.broadcast(dim_time.select(F.col("ts").alias("__hour"), "time_key"))
    return pings.withColumn("__hour", hour_start(F.col(time_col))).join(cal, "__hour").drop("__hour")


def attach_day_key(facts: DataFrame, dim_time: DataFrame, time_key_col: str = "time_key") -> DataFrame:
    """Adds ``day_key``: the time_key of hour 0 of each fact's date; facts
    of dates without that calendar row are dropped."""
    hours = F.broadcast(dim_time.select(F.col("time_key").alias(time_key_col), F.col("date").alias("__date")))
    midnights = F.broadcast(dim_time.where(F.col("hour") == 0).select(F.col("date").alias("__date"), F.col("time_key").alias("day_key")))
    return facts.join(hours, time_key_col).join(midnights, "__date").drop("__date")


def calendar_of(rows: DataFrame, hour_col: str) -> DataFrame:
    """Adds date, hour, weekday (Sunday = 0) and weekend flag of an hour column. They
    follow from the hour itself, so no calendar table is read."""
    d = F.to_date(hour_col)
    return rows.withColumns({
        "date": d,
        "hour": F.hour(hour_col).cast("smallint"),
        "day_of_week": day_of_week_sun0(d).cast("smallint"),
        "is_weekend": is_weekend_day(d),
    })


def route_hour_grid(dim_route: DataFrame, target_date) -> DataFrame:
    """Every known route (UNKNOWN excluded) for each hour 0-23 of the target
    date, with weekday (Sunday = 0), weekend flag and month. Each route row
    is fanned out to its 24 hours, no cross join."""
    target = F.lit(target_date).cast("date")
    routes = dim_route.where(F.col("route_id") != UNKNOWN_ROUTE).select("route_id").distinct()
    return routes.select(
        target.alias("forecast_date"),
        "route_id",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
        day_of_week_sun0(target).cast("int").alias("day_of_week"),
        F.when(F.dayofweek(target).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.month(target).alias("month"),
    )
