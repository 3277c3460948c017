"""Transport usage facts: one row per vehicle-hour, with route and nearest stop.

Plan shape at scale: located pings are reduced to the first ping of each
vehicle-hour by a grouped ``min_by`` (partial aggregation map-side, one
shuffle on (vehicle_id, hour_ts), so a hot vehicle or route never lands
whole in one task); the route lookup and the nearest-stop search are
broadcast joins against bounded timetable dimensions and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions import hour_start, normalize_route
from citypulse.operators.dimensions import UNKNOWN_ROUTE
from citypulse.operators.spatial import nearest_stop

USAGE_COLUMNS = [
    "ping_id", "hour_ts", "route_id", "stop_id", "trip_id", "vehicle_id",
    "delay_seconds", "occupancy_pct", "events_count",
]

_PING_FIELDS = ["id", "vehicle_id", "trip_id", "route_id", "latitude", "longitude", "delay_seconds", "recorded_at"]


def located_pings(pings: DataFrame) -> DataFrame:
    """Pings with both coordinates present; (0, 0) is kept."""
    return pings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def first_ping_per_vehicle_hour(pings: DataFrame, time_col: str = "recorded_at") -> DataFrame:
    """The first-arrived (smallest id) ping of every (vehicle_id, hour_ts).

    '' is an ordinary vehicle id; a ping without vehicle id is never merged
    with another: its own id joins the grouping key, so one scan and one
    aggregation serve both kinds. Adds ``hour_ts``.
    """
    p = pings.select(*_PING_FIELDS).withColumn("hour_ts", hour_start(F.col(time_col)))
    own = F.when(F.col("vehicle_id").isNull(), F.col("id")).alias("__own")
    rest = [c for c in p.columns if c not in ("vehicle_id", "hour_ts")]
    return (
        p.groupBy("vehicle_id", "hour_ts", own)
        .agg(F.min_by(F.struct(*rest), F.col("id")).alias("r"))
        .select("vehicle_id", "hour_ts", "r.*")
    )


def attach_route(pings: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Replace the feed route id by the timetable one, or 'UNKNOWN' when the
    normalised id is not a route of the dimension (NULL and '' included)."""
    routes = F.broadcast(dim_route.select(F.col("route_id").alias("__rid")).distinct())
    norm = pings.withColumn("__norm", normalize_route(F.col("route_id")))
    return (
        norm.join(routes, norm["__norm"] == routes["__rid"], "left")
        .withColumn("route_id", F.coalesce(F.col("__rid"), F.lit(UNKNOWN_ROUTE)))
        .drop("__norm", "__rid")
    )


def transport_usage(
    pings: DataFrame,
    dim_route: DataFrame,
    dim_stop: DataFrame | None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Usage facts for vehicle-hours not stored yet. Without ``dim_stop`` the
    nearest-stop search is left out and ``stop_id`` is NULL.

    ``stored`` holds the facts already in the table (restricted by the
    caller to the dates the pings touch); a stored vehicle-hour is never
    added again and a stored ping is never added twice.
    """
    firsts = first_ping_per_vehicle_hour(located_pings(pings))
    if stored is not None:
        # one anti-join: a known vehicle is keyed by its hour, a ping without
        # vehicle id by its own id
        seen = stored.select(
            F.col("vehicle_id").alias("__v"), F.col("hour_ts").alias("__h"),
            F.when(F.col("vehicle_id").isNull(), F.col("ping_id")).alias("__o"),
        )
        own = F.when(F.col("vehicle_id").isNull(), F.col("id"))
        cond = (
            seen["__v"].eqNullSafe(firsts["vehicle_id"])
            & (seen["__h"] == firsts["hour_ts"])
            & seen["__o"].eqNullSafe(own)
        )
        firsts = firsts.join(seen, cond, "left_anti")
    routed = attach_route(firsts, dim_route)
    stopped = routed.withColumn("stop_id", F.lit(None).cast("string")) if dim_stop is None else nearest_stop(routed, dim_stop)
    return stopped.select(
        F.col("id").alias("ping_id"),
        "hour_ts",
        "route_id",
        "stop_id",
        "trip_id",
        "vehicle_id",
        "delay_seconds",
        F.lit(None).cast("decimal(5,2)").alias("occupancy_pct"),
        F.lit(1).alias("events_count"),
    )


def nearest_stop_match(pings: DataFrame, dim_stop: DataFrame) -> DataFrame:
    """Every located ping with its nearest boarding stop (repeats kept)."""
    located = located_pings(pings).select(F.col("id").alias("ping_id"), "latitude", "longitude")
    return nearest_stop(located, dim_stop).select("ping_id", "stop_id", "distance_deg2")


def stop_visits(pings: DataFrame, dim_stop: DataFrame, reach: float = 0.001, most_minutes: int = 30) -> DataFrame:
    """Visits of known vehicles to stops. A ping is at its nearest stop when
    that is within ``reach`` degrees. A visit is a run of a vehicle's pings at
    one stop, neighbours at most ``most_minutes`` apart; a ping elsewhere ends it."""
    known = located_pings(pings).where(F.col("vehicle_id") != "")
    near = nearest_stop(known.select("id", "vehicle_id", "recorded_at", "latitude", "longitude"), dim_stop)
    at = near.select(
        "id", "vehicle_id", "recorded_at", F.when(F.col("distance_deg2") <= reach**2, F.col("stop_id")).alias("stop_id")
    )
    in_order = Window.partitionBy("vehicle_id").orderBy("recorded_at", "id")
    gap = F.unix_micros("recorded_at") - F.unix_micros(F.lag("recorded_at").over(in_order))
    stays = F.lag("stop_id").over(in_order).eqNullSafe(F.col("stop_id")) & (gap <= most_minutes * 60_000_000)
    runs = at.withColumn("starts", F.when(stays, 0).otherwise(1)).withColumn("visit", F.sum("starts").over(in_order))
    return runs.where(F.col("stop_id").isNotNull()).groupBy("vehicle_id", "visit", "stop_id").agg(
        F.min_by("id", F.struct("recorded_at", "id")).alias("first_ping_id"),
        F.min("recorded_at").alias("arrived_at"),
        F.max("recorded_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("pings"),
    ).select("first_ping_id", "vehicle_id", "stop_id", "arrived_at", "last_seen_at", "pings")


def transport_events(pings: DataFrame, dim_stop: DataFrame, loaded_at=None, source_system: str = "NVT_REALTIME") -> DataFrame:
    """Cleaned raw transport layer at poll grain: normalised route ('' for
    NULL), nearest stop, and the vehicle's own report time (NULL when 0)."""
    located = located_pings(pings).select(
        F.col("id").alias("ping_id"),
        F.coalesce(normalize_route(F.col("route_id")), F.lit("")).alias("route_id"),
        "trip_id", "vehicle_id", "delay_seconds", "latitude", "longitude", "recorded_at",
        F.when(F.col("timestamp") != 0, F.timestamp_seconds("timestamp")).alias("source_timestamp"),
    )
    loaded = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return nearest_stop(located, dim_stop).select(
        "ping_id", "route_id", "stop_id", "trip_id", "vehicle_id", "delay_seconds",
        "latitude", "longitude", "recorded_at", "source_timestamp",
        loaded.alias("loaded_at"),
        F.lit(source_system).alias("source_system"),
    )
