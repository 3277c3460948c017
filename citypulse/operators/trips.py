"""Vehicle movements: trips put together from position reports, and how evenly
vehicles follow each other at a stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.text import normalize_route
from citypulse.operators.quality import VEHICLE_RULES, out_of_range
from citypulse.operators.usage import attach_route, located_pings

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the sphere between two points in degrees (haversine formula)."""
    lat1, lon1, lat2, lon2 = (F.radians(c.cast("double")) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _leg(before: Column, after: Column) -> Column:
    return great_circle_km(before["latitude"], before["longitude"], after["latitude"], after["longitude"])


def _breaks(before: Column, after: Column, most_hours: int) -> Column:
    """1 where ``after`` does not continue ``before``."""
    gap = F.unix_micros(after["recorded_at"]) - F.unix_micros(before["recorded_at"])
    return F.when(gap <= most_hours * 3_600_000_000, 0).otherwise(1)


def vehicle_trips(pings: DataFrame, most_hours: int = 2) -> DataFrame:
    """One row for each run of a vehicle under one trip id without a pause of over
    ``most_hours``. Pings outside the city box, or without vehicle or trip id, are left out.

    Pings are put in order within a day only. The pieces found there, a few a day, are
    then joined where a trip runs past midnight. So no task sorts a vehicle's history.
    """
    inside = [~out_of_range(column, low, high) for _, column, low, high in VEHICLE_RULES if column in ("latitude", "longitude")]
    used = located_pings(pings).where("vehicle_id <> '' and trip_id <> ''").where(inside[0] & inside[1])
    point = F.struct("recorded_at", "id", "latitude", "longitude", "route_id").alias("at")
    points = used.select("vehicle_id", "trip_id", F.to_date("recorded_at").alias("day"), point)

    in_day = Window.partitionBy("vehicle_id", "trip_id", "day").orderBy("at.recorded_at", "at.id")
    steps = points.withColumn("before", F.lag("at").over(in_day)).withColumn("new", _breaks(F.col("before"), F.col("at"), most_hours))
    pieces = steps.withColumn("piece", F.sum("new").over(in_day)).groupBy("vehicle_id", "trip_id", "day", "piece").agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.count(F.lit(1)).alias("pings"),
        F.sum(F.when(F.col("new") == 0, _leg(F.col("before"), F.col("at"))).otherwise(0.0)).alias("km"),
    )

    in_order = Window.partitionBy("vehicle_id", "trip_id").orderBy("first.recorded_at", "first.id")
    joined = pieces.withColumn("before", F.lag("last").over(in_order)).withColumn("new", _breaks(F.col("before"), F.col("first"), most_hours))
    bridge = F.when(F.col("new") == 0, _leg(F.col("before"), F.col("first"))).otherwise(0.0)
    trips = joined.withColumn("trip", F.sum("new").over(in_order)).groupBy("vehicle_id", "trip_id", "trip").agg(
        F.min("first").alias("first"), F.max("last.recorded_at").alias("ended_at"), F.sum("pings").alias("pings"),
        F.sum(F.col("km") + bridge).alias("distance_km"),
    )
    hours = (F.unix_micros("ended_at") - F.unix_micros("first.recorded_at")) / 3_600_000_000
    return trips.select(
        F.col("first.id").alias("first_ping_id"), "vehicle_id", "trip_id",
        F.coalesce(normalize_route(F.col("first.route_id")), F.lit("")).alias("route_id"),
        F.col("first.recorded_at").alias("started_at"), "ended_at", "pings", "distance_km",
        F.when(hours > 0, F.col("distance_km") / hours).alias("speed_kmh"),
    )


def headway_regularity(visits: DataFrame, pings: DataFrame, dim_route: DataFrame) -> DataFrame:
    """How far apart vehicles of a route reach a stop, and how long riders who come at
    random wait: longer than half the mean headway wherever vehicles bunch.

    A visit belongs to the route of its first ping. Headways are taken within a UTC date.
    """
    routes = attach_route(pings.select(F.col("id").alias("first_ping_id"), "route_id"), dim_route.where("route_id <> 'UNKNOWN'"))
    arrivals = visits.select("first_ping_id", "stop_id", "arrived_at").join(routes.where("route_id <> 'UNKNOWN'"), "first_ping_id")
    in_day = Window.partitionBy("route_id", "stop_id", F.to_date("arrived_at")).orderBy("arrived_at")
    seconds = (F.unix_micros("arrived_at") - F.unix_micros(F.lag("arrived_at").over(in_day))) / 1_000_000
    gaps = arrivals.select("route_id", "stop_id", seconds.alias("headway")).where("headway is not null")
    total, squares = F.sum("headway"), F.sum(F.col("headway") * F.col("headway"))
    return gaps.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("headways"),
        F.avg("headway").alias("mean_headway_s"),
        F.when(total > 0, squares / (2 * total)).otherwise(0.0).alias("mean_wait_s"),
    )
