"""The warehouse kept for a folder of landed tables, which the dashboards read.

The first job that asks for it loads all landed pings. Later ones only look which
files have landed since, load those, and refresh the periods that they touch. So a
chart reads stored facts of its dates, or a summary of a few rows for each period,
and never the pings.

It holds the usage facts, and three tables made from them (see
:mod:`citypulse.operators.rollups`): ``usage_hours`` and ``usage_days`` with bitmaps of
the vehicles seen, and ``usage_summary`` with the counts of every hour, day, week
and month. A landed file that is changed or gone means that the folder was written
anew; a new warehouse is then begun beside the old one.

Facts keep the route and stop they had when loaded. One session at a time may
refresh a warehouse; the jobs of one session take turns.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import itertools
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions import utc_date
from citypulse.operators import quality, rollups
from citypulse.plans.store import Store
from citypulse.plans.usage_load import USAGE_PARTITIONS, load_usage, route_dim, stop_dim
from citypulse.session import use_utc, warehouse_root
from citypulse.sources.tables import read_table, table_path, warehouse_scan

_TURN = threading.Lock()
_FILE = ["path", "length", "modified"]
# The first date of the longer period that a date is in.
FIRST_DATE = {
    "week": lambda d: d - dt.timedelta(d.weekday()),
    "month": lambda d: d.replace(day=1),
}


def _changed_hours(store: Store, dates: list[dt.date]) -> DataFrame:
    """Hours of ``dates`` whose stored facts the summary does not count in full."""
    facts = store.read("fact_transport_usage").where(F.col("date").isin(dates))
    counted = facts.groupBy("hour_ts", "date").agg(F.count(F.lit(1)).alias("events"))
    summary = store.read("usage_summary")
    if summary is None:
        return counted.select("hour_ts", "date")
    known = summary.where(F.col("period").isin([f"hour-{d}" for d in dates]) & F.col("route_id").isNull())
    known = known.select(F.col("period_start").alias("hour_ts"), "events")
    return counted.join(known, ["hour_ts", "events"], "left_anti").select("hour_ts", "date")


def refresh_summary(store: Store, dates: DataFrame) -> None:
    """Bring the summary up to date with the stored facts of ``dates``.

    Facts are read for the hours with new ones alone. Days are merged from the
    stored hours, weeks and months from the stored days. The summary's hours are
    written last, as they tell what it counts: a run stopped before that is made up
    for by the next one.
    """
    hours = _changed_hours(store, [d for d, in dates.collect()]).checkpoint(eager=True)
    touched = [d for d, in hours.select("date").distinct().collect()]
    if not touched and store.read("usage_summary") is not None:
        return
    in_dates = F.col("date").isin(touched)
    facts = store.read("fact_transport_usage").where(in_dates).join(F.broadcast(hours), ["hour_ts", "date"], "left_semi")
    store.append("vehicle_numbers", rollups.number_vehicles(facts, store.read("vehicle_numbers")))
    new = rollups.usage_by_hour(facts, store.read("vehicle_numbers")).withColumn("date", utc_date("hour_ts"))
    kept = store.read("usage_hours")
    if kept is None:
        store.put("usage_hours", new.hint("rebalance", "date"))
    else:
        kept = kept.where(in_dates).join(F.broadcast(hours), ["hour_ts", "date"], "left_anti")
        store.overwrite("usage_hours", kept.unionByName(new).hint("rebalance", "date"))

    by_hour = store.read("usage_hours").where(in_dates)
    store.put("usage_days", rollups.merge_usage(by_hour, ["date", "route_id"]).hint("rebalance", "date"))
    days = store.read("usage_days")
    periods = [days.where(in_dates).select("*", F.lit("day").alias("grain"), F.col("date").cast("timestamp").alias("period_start")).drop("date")]
    for grain, first in FIRST_DATE.items():
        starts = {first(d) for d in touched}
        near = F.lit(False) if not starts else F.col("date").between(min(starts), max(starts) + dt.timedelta(30))
        start = F.to_date(F.date_trunc(grain, "date"))
        own = days.where(near & start.isin(starts))
        periods.append(rollups.merge_usage(own, [F.lit(grain).alias("grain"), start.cast("timestamp").alias("period_start"), "route_id"]))
    _store_summary(store, functools.reduce(DataFrame.unionByName, periods))
    _store_summary(store, by_hour.select("*", F.lit("hour").alias("grain"), F.col("hour_ts").alias("period_start")))


def _store_summary(store: Store, rows: DataFrame) -> None:
    """One partition for each longer period, and one for all hours of a day."""
    period = F.concat_ws("-", "grain", utc_date("period_start").cast("string"))
    store.put("usage_summary", rollups.summarise(rows).withColumn("period", period).hint("rebalance", "period"))


def refresh(store: Store, pings: DataFrame, dim_route: DataFrame, dim_stop: DataFrame) -> None:
    """Load the facts of newly landed pings and refresh the summary. The scan that tells
    their dates also counts the rows failing each quality rule (``load_quality``)."""
    checked = quality.failures_by_date(pings, utc_date("recorded_at")).checkpoint(eager=True)
    dates = checked.select("date")
    load_usage(store, pings, dim_route, dim_stop, dates)
    refresh_summary(store, dates)
    rules = [name for name, _ in quality.vehicle_failures()]
    counts = checked.unpivot(["date", "checked"], rules, "rule_name", "failed")
    store.append("load_quality", counts.withColumn("loaded_at", F.current_timestamp()))


def kept_folder(spark: SparkSession, data_dir: str) -> str:
    """Where everything kept for the landed tables in ``data_dir`` lies."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{warehouse_root(spark)}/kept-{name}"


def kept_warehouse(spark: SparkSession, data_dir: str) -> Store:
    """The warehouse of the landed tables in ``data_dir``, brought up to date."""
    use_utc(spark)
    path = table_path(data_dir, "vehicle_pings")
    with _TURN:
        # only the list of files is read, not what they hold
        landed = spark.read.format("binaryFile").load(path).select("path", "length", F.col("modificationTime").alias("modified"))
        for version in itertools.count():
            store = Store(spark, f"{kept_folder(spark, data_dir)}/usage-{version}", USAGE_PARTITIONS)
            loaded = store.read("loaded_files")
            if loaded is None or loaded.join(landed, _FILE, "left_anti").isEmpty():
                break
        pings = read_table(spark, data_dir, "vehicle_pings")
        if loaded is not None:
            new = landed.join(loaded, _FILE, "left_anti").collect()
            if not new:
                return store
            landed = spark.createDataFrame(new, landed.schema)
            pings = spark.read.schema(pings.schema).parquet(*[r["path"] for r in new])
        refresh(store, pings, route_dim(spark, data_dir), stop_dim(spark, data_dir))
        store.append("loaded_files", landed)
        return store


def usage_facts(spark: SparkSession, data_dir: str, dates: tuple[Column, Column] | None = None) -> DataFrame:
    """Stored usage facts, of the dates from the first up to the second if given."""
    return warehouse_scan(kept_warehouse(spark, data_dir).read("fact_transport_usage"), "hour_ts", *(dates or ()))


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every hour, day, week and month, per route and over all (NULL)."""
    return kept_warehouse(spark, data_dir).read("usage_summary")


def hourly_performance(spark: SparkSession, data_dir: str, dates: tuple[Column, Column] | None = None) -> DataFrame:
    """Hourly route performance from the summary."""
    return warehouse_scan(rollups.hourly_performance(usage_summary(spark, data_dir)), "hour_ts", *(dates or ()))


def history_dates(target_date: str) -> tuple[Column, Column]:
    """The four weeks before a target date, which its weekday history covers."""
    target = F.lit(target_date).cast("date")
    return F.date_sub(target, 28), target
