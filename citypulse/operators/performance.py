"""Route performance of the usage facts: hourly, daily and long-format KPIs.

All are grouped aggregations; Spark aggregates partially before the shuffle,
so a route holding a large share of the rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions import utc_date
from citypulse.operators.dimensions import UNKNOWN_ROUTE

HOURLY_COLUMNS = ["hour_ts", "route_id", "total_trips", "unique_vehicles", "avg_delay_seconds", "total_delay_seconds"]
DAILY_COLUMNS = ["kpi_date", "route_id", "total_trips", "unique_vehicles", "avg_delay_seconds", "total_delay_seconds"]
ROUTE_KPI_METRICS = ["total_trips", "unique_vehicles", "avg_delay_seconds", "total_delay_seconds"]
KPI_COLUMNS = ["kpi_date", "route_id", "stop_id", "metric_name", "metric_value", "computed_at"]


def route_performance_hourly(usage: DataFrame) -> DataFrame:
    """Per (hour_ts, route_id): usage rows, distinct non-NULL vehicles, and
    mean and total of the non-NULL delays (NULL without delays)."""
    return usage.groupBy("hour_ts", "route_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.countDistinct("vehicle_id").alias("unique_vehicles"),
        F.avg("delay_seconds").cast("double").alias("avg_delay_seconds"),
        F.sum("delay_seconds").cast("bigint").alias("total_delay_seconds"),
    )


def round_mean_half_up(total: Column, count: Column) -> Column:
    """Exact integer mean total/count rounded half away from zero (2.5 -> 3,
    -2.5 -> -3); NULL when count is 0."""
    t = total.cast("bigint")
    c = count.cast("bigint")
    mag = F.floor((F.abs(t) * 2 + c) / (c * 2))
    return F.when(c > 0, (F.signum(t) * mag).cast("int"))


def route_performance_daily(usage: DataFrame) -> DataFrame:
    """Per (UTC date, route_id): rows, distinct vehicles over the day,
    rounded mean delay and total delay."""
    return (
        usage.withColumn("kpi_date", utc_date("hour_ts"))
        .groupBy("kpi_date", "route_id")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.countDistinct("vehicle_id").alias("unique_vehicles"),
            F.sum("delay_seconds").cast("bigint").alias("total_delay_seconds"),
            F.count("delay_seconds").alias("__n"),
        )
        .select(
            "kpi_date", "route_id", "total_trips", "unique_vehicles",
            round_mean_half_up(F.col("total_delay_seconds"), F.col("__n")).alias("avg_delay_seconds"),
            "total_delay_seconds",
        )
    )


def route_kpi_daily(daily: DataFrame, computed_at=None) -> DataFrame:
    """Daily route KPIs in long format; NULL values give no row."""
    computed = F.current_timestamp() if computed_at is None else F.lit(computed_at).cast("timestamp")
    long = daily.select(
        "kpi_date", "route_id",
        *[F.col(m).cast("decimal(18,4)").alias(m) for m in ROUTE_KPI_METRICS],
    ).unpivot(["kpi_date", "route_id"], ROUTE_KPI_METRICS, "metric_name", "metric_value")
    return long.where(F.col("metric_value").isNotNull()).select(
        "kpi_date", "route_id",
        F.lit(None).cast("string").alias("stop_id"),
        "metric_name", "metric_value",
        computed.alias("computed_at"),
    )


def delay_anomalies(performance: DataFrame, days: int = 7, least_hours: int = 24, limit: float = 3.0) -> DataFrame:
    """Mean delay of each known route-hour in standard deviations from the
    route's preceding ``days``. An hour is scored when that history has at
    least ``least_hours`` hours with a delay, not all equal, and is an anomaly
    beyond ``limit``. A route's window holds one row per hour of service."""
    delay = F.col("avg_delay_seconds")
    before = Window.partitionBy("route_id").orderBy(F.unix_seconds("hour_ts")).rangeBetween(-days * 86400, -1)
    scored = performance.where(delay.isNotNull() & (F.col("route_id") != UNKNOWN_ROUTE)).select(
        "hour_ts", "route_id", "avg_delay_seconds",
        F.count(delay).over(before).alias("history_hours"),
        (F.min(delay).over(before) < F.max(delay).over(before)).alias("varied"),
        F.avg(delay).over(before).alias("mean"),
        F.stddev_samp(delay).over(before).alias("deviation"),
    )
    z = F.col("z_score")
    return (
        scored.where((F.col("history_hours") >= least_hours) & F.col("varied"))
        .withColumn("z_score", (delay - F.col("mean")) / F.col("deviation"))
        .select("hour_ts", "route_id", "avg_delay_seconds", "history_hours", "z_score", (F.abs(z) > limit).alias("is_anomaly"))
    )
