"""Usage rollups that merge exactly, distinct vehicles included.

Distinct counts of hours can't be added up to those of a day: most vehicles are
seen in many hours. So vehicles are numbered, and a rollup row holds a bitmap with
a bit for each vehicle seen. Bitmaps are merged by OR, and counting the bits then
gives the exact number for any longer period or for all routes, without the facts.

A row of a rollup has its keys, the ``part`` of the vehicle numbers that its bitmap
covers (NULL for usage without a vehicle id), and the measures below. ``events``
counts usage rows, ``delayed`` those with a delay, ``delay_total`` adds these up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions import utc_date
from citypulse.operators.performance import round_mean_half_up

MEASURES = ["events", "delayed", "delay_total", "vehicles"]
# New vehicles are numbered in this many lanes at once.
LANES = 64


def number_vehicles(vehicles: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Numbers (``vehicle_id``, ``number``) for the vehicles that ``known`` lacks.

    A vehicle's lane comes from its id, and each lane gives every 64th number, so
    no task sorts all vehicles and the numbers stay close together. '' is an
    ordinary id; NULL gets no number.
    """
    lane = F.pmod(F.xxhash64("vehicle_id"), F.lit(LANES)).alias("lane")
    new = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", lane).distinct()
    place = F.row_number().over(Window.partitionBy("lane").orderBy("vehicle_id"))
    if known is None:
        return new.select("vehicle_id", (F.col("lane") + 1 + (place - 1) * LANES).alias("number"))
    last = known.groupBy(lane).agg(F.max("number").alias("last"))
    new = new.join(known.select("vehicle_id"), "vehicle_id", "left_anti").join(last, "lane", "left")
    # a lane's numbers are 1 + lane, 1 + lane + 64, ...
    start = F.coalesce(F.col("last"), F.col("lane") + 1 - LANES)
    return new.select("vehicle_id", (start + place * LANES).alias("number"))


def usage_by_hour(facts: DataFrame, numbers: DataFrame) -> DataFrame:
    """The finest rollup: one row for each hour, route and part of the vehicles."""
    rows = facts.select("hour_ts", "route_id", "vehicle_id", "delay_seconds").join(numbers, "vehicle_id", "left")
    bit = F.bitmap_bit_position("number")
    return (
        rows.groupBy("hour_ts", "route_id", F.bitmap_bucket_number("number").alias("part"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("delay_seconds").alias("delayed"),
            F.sum("delay_seconds").cast("bigint").alias("delay_total"),
            F.bitmap_construct_agg(bit).alias("vehicles"),
            F.coalesce(F.max(bit), F.lit(-8)).alias("last"),
        )
        # bytes after the last vehicle are all 0 and need not be stored
        .withColumn("vehicles", F.expr("substring(vehicles, 1, cast(last div 8 + 1 as int))"))
        .drop("last")
    )


def merge_usage(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rollup rows merged to coarser ``keys``; vehicles in several rows stay one."""
    return (
        rows.groupBy(*keys, "part")
        .agg(
            F.sum("events").alias("events"),
            F.sum("delayed").alias("delayed"),
            F.sum("delay_total").alias("delay_total"),
            F.bitmap_or_agg("vehicles").alias("vehicles"),
            F.max(F.length("vehicles")).alias("size"),
        )
        .withColumn("vehicles", F.substring("vehicles", F.lit(1), F.col("size")))
        .drop("size")
    )


def count_merged(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts of rollup rows that ``keys`` and ``part`` identify, as merging leaves them:
    usage rows, delays and the number of distinct vehicles."""
    return rows.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.sum("delayed").alias("delayed"),
        F.sum("delay_total").alias("delay_total"),
        F.sum(F.bitmap_count("vehicles")).alias("vehicles"),
    )


def count_usage(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Counts of any rollup rows per ``keys``."""
    merged = merge_usage(rows, keys)
    return count_merged(merged, [c for c in merged.columns if c not in ("part", *MEASURES)])


def summarise(by_route: DataFrame) -> DataFrame:
    """Summary rows of merged rollup rows keyed by ``grain``, ``period_start`` and ``route_id``:
    one for each route, and one over all routes whose ``route_id`` is NULL."""
    period = ["grain", "period_start"]
    overall_ = count_usage(by_route, period).withColumn("route_id", F.lit(None).cast("string"))
    return count_merged(by_route, [*period, "route_id"]).unionByName(overall_)


def overall(summary: DataFrame, grain: str) -> DataFrame:
    """Summary rows over all routes, one for each period."""
    return summary.where((F.col("grain") == grain) & F.col("route_id").isNull())


def by_route(summary: DataFrame, grain: str) -> DataFrame:
    """Summary rows of each route, ``UNKNOWN`` included."""
    return summary.where((F.col("grain") == grain) & F.col("route_id").isNotNull())


def mean_delay() -> Column:
    """Mean of the non-NULL delays of a rollup or summary row; NULL without any."""
    return F.when(F.col("delayed") > 0, F.col("delay_total") / F.col("delayed"))


def hourly_performance(summary: DataFrame) -> DataFrame:
    """Hourly route performance, as :func:`performance.route_performance_hourly` gives it."""
    return by_route(summary, "hour").select(
        F.col("period_start").alias("hour_ts"), "route_id",
        F.col("events").alias("total_trips"), F.col("vehicles").alias("unique_vehicles"),
        mean_delay().alias("avg_delay_seconds"), F.col("delay_total").alias("total_delay_seconds"),
    )


def daily_performance(summary: DataFrame) -> DataFrame:
    """Daily route performance, as :func:`performance.route_performance_daily` gives it."""
    return by_route(summary, "day").select(
        utc_date("period_start").alias("kpi_date"), "route_id",
        F.col("events").alias("total_trips"), F.col("vehicles").alias("unique_vehicles"),
        round_mean_half_up(F.col("delay_total"), F.col("delayed")).alias("avg_delay_seconds"),
        F.col("delay_total").alias("total_delay_seconds"),
    )


def load_summary(summary: DataFrame) -> DataFrame:
    """Per UTC date: facts, distinct routes (UNKNOWN counts), distinct hours
    and distinct non-NULL vehicles."""
    day, overall_ = F.col("grain") == "day", F.col("route_id").isNull()
    return summary.where(F.col("grain").isin("hour", "day")).groupBy(utc_date("period_start").alias("load_date")).agg(
        F.max(F.when(day & overall_, F.col("events"))).alias("facts"),
        F.count_if(day & ~overall_).alias("routes"),
        F.count_if(~day & overall_).alias("hours"),
        F.max(F.when(day & overall_, F.col("vehicles"))).alias("vehicles"),
    )
