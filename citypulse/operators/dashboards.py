"""Dashboard queries over the warehouse.

Most take the stored usage summary (``grain``, ``period_start``, ``route_id`` and
counts), whose size is bounded by routes and hours. Distinct vehicles over
periods that the summary lacks come from its bitmaps per hour or day. Only the
queries on stops and single rows take the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions import day_of_week_sun0, hour_of, is_weekend_day, utc_date
from citypulse.operators.dimensions import UNKNOWN_ROUTE, calendar_of
from citypulse.operators.performance import HOURLY_COLUMNS
from citypulse.operators.rollups import by_route, count_usage, mean_delay, overall

SKETCH_BITS = 14  # size of the HyperLogLog sketches; small groups are counted exactly


def active_vehicles_now(summary: DataFrame) -> DataFrame:
    """The latest hour with usage: its distinct vehicles and events."""
    latest = F.max_by(F.struct(F.col("period_start").alias("hour_ts"), "vehicles", "events"), F.col("period_start"))
    return overall(summary, "hour").agg(latest.alias("r")).select("r.*").where(F.col("hour_ts").isNotNull())


def active_routes_by_day(summary: DataFrame) -> DataFrame:
    """Per UTC date: distinct known routes in service and all usage rows."""
    return by_route(summary, "day").groupBy(utc_date("period_start").alias("date")).agg(
        F.count_if(F.col("route_id") != UNKNOWN_ROUTE).alias("routes"), F.sum("events").alias("events")
    )


def vehicles_by_hour(usage_hours: DataFrame) -> DataFrame:
    """Per hour of day over all dates: distinct vehicles and usage rows."""
    return count_usage(usage_hours, [hour_of("hour_ts").alias("hour")]).select("hour", "vehicles", "events")


def top_routes(usage_days: DataFrame, k: int = 10) -> DataFrame:
    """The k known routes with the most distinct vehicles, ties by route_id."""
    per_route = count_usage(usage_days.where(F.col("route_id") != UNKNOWN_ROUTE), ["route_id"])
    order = [F.col("vehicles").desc(), F.col("route_id").asc()]
    top = per_route.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "route_id", "vehicles", "events")


def route_type_distribution(summary: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Usage rows and their share per route type (NULL type is a group)."""
    per_route = by_route(summary, "month").groupBy("route_id").agg(F.sum("events").alias("events"))
    typed = per_route.join(F.broadcast(dim_route.select("route_id", "route_type")), "route_id", "left")
    per_type = typed.groupBy("route_type").agg(F.sum("events").cast("bigint").alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return per_type.select("route_type", "events", (F.col("events") / total).alias("share"))


def speed_by_route_hour(pings: DataFrame, token: str = "NVT_") -> DataFrame:
    """Mean speed (m/s) per normalised route and hour of day, from every ping."""
    route = F.replace(F.col("route_id"), F.lit(token), F.lit(""))
    p = pings.select(route.alias("route_id"), hour_of("recorded_at").alias("hour"), "speed").where(
        F.col("speed").isNotNull() & F.col("route_id").isNotNull() & (F.col("route_id") != "")
    )
    return p.groupBy("route_id", "hour").agg(
        F.count(F.lit(1)).alias("pings"),
        (F.sum("speed").cast("double") / F.count(F.lit(1))).alias("speed"),
    )


def delay_by_route(summary: DataFrame) -> DataFrame:
    """Per route: usage rows, rows with a delay, and the mean delay."""
    totals = by_route(summary, "month").groupBy("route_id").agg(
        *[F.sum(c).alias(c) for c in ("events", "delayed", "delay_total")]
    )
    return totals.select("route_id", "events", "delayed", mean_delay().alias("avg_delay_seconds"))


def usage_trend(summary: DataFrame) -> DataFrame:
    """Usage rows and distinct vehicles per day, ISO week (from Monday) and month."""
    return summary.where((F.col("grain") != "hour") & F.col("route_id").isNull()).select(
        "grain", utc_date("period_start").alias("period_start"), "events", "vehicles"
    )


def weekday_vs_weekend(summary: DataFrame) -> DataFrame:
    """Mean usage rows per day for each hour, weekdays against weekends."""
    per_date_hour = overall(summary, "hour").select(
        utc_date("period_start").alias("date"), hour_of("period_start").alias("hour"), "events"
    ).withColumn("is_weekend", is_weekend_day("date"))
    days = per_date_hour.groupBy("is_weekend").agg(F.countDistinct("date").alias("days"))
    events = per_date_hour.groupBy("is_weekend", "hour").agg(F.sum("events").cast("bigint").alias("events"))
    return events.join(days, "is_weekend").select(
        "is_weekend", "hour", "events", "days", (F.col("events") / F.col("days")).alias("avg_events_per_day")
    )


def period_comparison(usage: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """Usage rows and distinct vehicles of each route in two date ranges (start
    included, end not), with the relative change in rows. ``usage`` is a stored
    table: the ranges filter its ``date`` partitions."""
    d = F.col("date")
    a, b = ((d >= F.lit(start).cast("date")) & (d < F.lit(end).cast("date")) for start, end in (first, second))
    counts = usage.where(a | b).groupBy("route_id").agg(
        F.count_if(a).alias("first_events"),
        F.count_if(b).alias("second_events"),
        F.countDistinct(F.when(a, F.col("vehicle_id"))).alias("first_vehicles"),
        F.countDistinct(F.when(b, F.col("vehicle_id"))).alias("second_vehicles"),
    )
    before = F.col("first_events")
    return counts.withColumn("change", F.when(before > 0, (F.col("second_events") - before) / before))


def busiest_stops(usage: DataFrame, dim_stop: DataFrame, k: int = 10) -> DataFrame:
    """The k stops nearest to the most vehicle-hours, with coordinates."""
    per_stop = usage.where(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("stop_id").asc()]
    top = per_stop.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "stop_id", "events")
    return ranked.join(F.broadcast(dim_stop.select("stop_id", "stop_name", "latitude", "longitude")), "stop_id", "left").select(
        "rank", "stop_id", "stop_name", "latitude", "longitude", "events"
    )


def hourly_heatmap(summary: DataFrame) -> DataFrame:
    """Usage rows by weekday (Sunday = 0) and hour, one column per hour."""
    hours = list(range(24))
    p = (
        overall(summary, "hour")
        .select(day_of_week_sun0(utc_date("period_start")).alias("day_of_week"), hour_of("period_start").alias("hour"), "events")
        .groupBy("day_of_week")
        .pivot("hour", hours)
        .sum("events")
    )
    return p.select(
        "day_of_week",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours],
    )


def busiest_route(summary: DataFrame) -> Column:
    """Scalar column: the known route with the most usage rows, ties the
    smallest route_id."""
    known = by_route(summary, "month").where(F.col("route_id") != UNKNOWN_ROUTE)
    per_route = known.groupBy("route_id").agg(F.sum("events").alias("n"))
    return per_route.agg(F.min_by("route_id", F.struct((-F.col("n")).alias("n"), F.col("route_id")))).scalar()


def dashboard_slice(usage: DataFrame, dim_route: DataFrame, route_id: str | Column) -> DataFrame:
    """Usage rows of one route with calendar and route attributes."""
    return calendar_of(usage.where(F.col("route_id") == F.lit(route_id)), "hour_ts").join(
        F.broadcast(dim_route.select("route_id", "route_name", "route_type")), "route_id", "left"
    ).select(
        "ping_id", "hour_ts", "date", "hour", "day_of_week", "is_weekend", "route_id", "route_name",
        "route_type", "stop_id", "vehicle_id", "delay_seconds",
    )


def _estimated_vehicles(bits: int) -> Column:
    """Estimate of distinct vehicles. Ids are hashed first, because sketches
    skip empty strings and '' is an ordinary id."""
    known = F.when(F.col("vehicle_id").isNotNull(), F.xxhash64("vehicle_id"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(known, bits)).cast("double")


def approx_route_unique_vehicles(usage: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per (hour_ts, route_id): exact rows and a HyperLogLog estimate of
    distinct vehicles; no distinct-count shuffle of vehicle ids."""
    return usage.groupBy("hour_ts", "route_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        _estimated_vehicles(bits).alias("unique_vehicles_est"),
    )


def approx_active_vehicles_by_hour(usage: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per hour of day: exact rows and estimated distinct vehicles."""
    return usage.groupBy(hour_of("hour_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        _estimated_vehicles(bits).alias("vehicles_est"),
    )


def route_history_profile(performance: DataFrame, target_date) -> DataFrame:
    """Same-weekday history over [target - 28 days, target) per route and
    hour: mean vehicles, mean non-NULL delay and the number of samples."""
    target = F.lit(target_date).cast("date")
    d = utc_date("hour_ts")
    hist = performance.select(*HOURLY_COLUMNS).where(
        (d >= F.date_sub(target, 28)) & (d < target) & (F.dayofweek(d) == F.dayofweek(target))
    )
    return hist.groupBy("route_id", hour_of("hour_ts").alias("hour")).agg(
        F.avg("unique_vehicles").alias("avg_vehicles"),
        F.avg("avg_delay_seconds").alias("avg_delay_seconds"),
        F.count(F.lit(1)).alias("samples"),
    )
