"""Loads of the usage warehouse: vehicle-hour facts and their hourly performance.

Each load only reads back the date partitions that its pings touch, and is safe
to repeat: a stored vehicle-hour is never added again, and performance is
recomputed from stored facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions import hour_start
from citypulse.operators import dimensions, performance, usage
from citypulse.plans.store import Store
from citypulse.sources.tables import read_table

USAGE_PARTITIONS = {
    "fact_transport_usage": "date",
    "fact_route_performance": "date",
    "fact_route_performance_daily": "kpi_date",
    "transport_events": "date",
    "kpi_daily": "kpi_date",
    "usage_hours": "date",
    "usage_days": "date",
    "usage_summary": "period",
}
# Files tell from a Bloom filter that they don't hold a route.
ROUTE_FILTERS = {"parquet.bloom.filter.enabled#route_id": "true", "parquet.bloom.filter.expected.ndv#route_id": "5000"}


def route_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_route(read_table(spark, data_dir, "gtfs_routes"))


def stop_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_stop(read_table(spark, data_dir, "gtfs_stops"))


def load_usage(
    store: Store, pings: DataFrame, dim_route: DataFrame, dim_stop: DataFrame | None, dates: DataFrame | None = None
) -> None:
    """Append facts of unseen vehicle-hours to the usage table, in one job:
    only the date partitions the pings touch are read back for the check. A caller
    that knows their ``date``s passes them, which saves a scan. Without ``dim_stop``
    the facts have no stop."""
    if dates is None:
        dates = pings.withColumn("date", F.to_date("recorded_at"))
    stored = store.touched("fact_transport_usage", dates)
    new = usage.transport_usage(pings, dim_route, dim_stop, stored).withColumn("date", F.to_date("hour_ts"))
    # a date's rows come together in files of even size, sorted so that hour and
    # route filters skip row groups
    together = new.hint("rebalance", "date").sortWithinPartitions("date", "hour_ts", "route_id")
    store.append("fact_transport_usage", together, ROUTE_FILTERS)


def stale_hours(store: Store, dates: DataFrame) -> DataFrame:
    """Hours of the given dates whose stored performance does not count every
    stored fact. Facts are only ever added, so these are the hours with new
    facts, also those of a run that stopped before its performance was written."""
    hour = ["hour_ts", "date"]
    counted = store.touched("fact_transport_usage", dates).groupBy(*hour).agg(F.count(F.lit(1)).alias("trips"))
    current = store.touched("fact_route_performance", dates)
    if current is not None:
        known = current.groupBy(*hour).agg(F.sum("total_trips").alias("trips"))
        counted = counted.join(known, [*hour, "trips"], "left_anti")
    return counted.select(*hour)


def refresh_hourly_performance(store: Store, touched: DataFrame) -> None:
    """Recompute route performance of the hours with new facts, among the dates
    of ``touched``, from all stored facts of those hours, and upsert it: other
    hours of the same date partitions are kept as stored."""
    dates = touched.select("date").distinct().checkpoint(eager=True)
    # at most 24 hours for each date
    hours = stale_hours(store, dates).checkpoint(eager=True)
    current = store.touched("fact_route_performance", hours)
    if current is not None and hours.isEmpty():
        return
    stored = store.touched("fact_transport_usage", hours)
    facts = stored.join(F.broadcast(hours), ["hour_ts", "date"], "left_semi")
    perf = performance.route_performance_hourly(facts).withColumn("date", F.to_date("hour_ts"))
    if current is None:
        store.overwrite("fact_route_performance", perf)
        return
    kept = current.join(F.broadcast(hours), ["hour_ts", "date"], "left_anti")
    store.overwrite("fact_route_performance", kept.unionByName(perf))


def batch_hours(pings: DataFrame) -> DataFrame:
    """(hour_ts, date) of the located pings of a batch."""
    h = usage.located_pings(pings).select(F.date_trunc("hour", "recorded_at").alias("hour_ts"))
    return h.withColumn("date", F.to_date("hour_ts"))


def run_realtime_load(
    store: Store,
    staged: DataFrame,
    dim_route: DataFrame,
    dim_stop: DataFrame,
    up_to_id: int | None = None,
) -> int:
    """One run of the poll-to-performance job over the staged pings not yet
    consumed (id above the committed mark, up to ``up_to_id``).

    Steps: new hours into the calendar, facts of unseen vehicle-hours into
    the usage table, hourly performance of the touched hours upserted, and
    finally the consumed mark committed. Every step is idempotent, so a run
    stopped half-way is repaired by the next one. Returns the rows consumed.
    """
    progress = store.read("realtime_progress")
    low = None if progress is None else progress.agg(F.max("high_id")).first()[0]
    pending = staged if low is None else staged.where(F.col("id") > F.lit(low))
    if up_to_id is not None:
        pending = pending.where(F.col("id") <= F.lit(up_to_id))
    # one scan gives the size of the batch, its hours and its last id. Pings staged
    # from now on have larger ids and wait for the next run
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    hours = pending.groupBy(hour_start("recorded_at").alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("high_id"), F.count_if(located).alias("located")
    ).checkpoint(eager=True)
    summary = hours.agg(F.sum("n").alias("n"), F.max("high_id").alias("high_id")).first()
    if not summary["n"]:
        return 0
    batch = pending.where(F.col("id") <= F.lit(summary["high_id"]))
    store.insert_new("dim_time", dimensions.dim_time(hours, time_col="hour_ts"), ["time_key"])
    touched = hours.where("located > 0").select("hour_ts", F.to_date("hour_ts").alias("date"))
    load_usage(store, batch, dim_route, dim_stop, touched)
    refresh_hourly_performance(store, touched)
    mark = batch.sparkSession.createDataFrame(
        [(int(summary["high_id"]), int(summary["n"]))], "high_id bigint, consumed bigint"
    ).withColumn("committed_at", F.current_timestamp())
    store.append("realtime_progress", mark)
    return int(summary["n"])
