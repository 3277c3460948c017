"""Readers for the landed tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed tables and the columns each reader exposes. Growing tables are
# vehicle_pings, vehicle_polls and demand_training; the rest are fixed-size.
LANDED_TABLES = (
    "vehicle_pings",
    "vehicle_polls",
    "demand_training",
    "gtfs_routes",
    "gtfs_stops",
    "weather_payloads",
    "weather_readings",
    "weather_codes",
    "forecast_history",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table. Column pruning and filters reach the Parquet scan
    because callers select and filter before any action."""
    return spark.read.parquet(table_path(data_dir, name))


def warehouse_scan(table: DataFrame, time_col: str, start=None, end=None) -> DataFrame:
    """Rows of a stored table over ``[start, end)`` of ``time_col``.

    Tables written by this library are partitioned by ``date``; a bound on the
    time column is mirrored onto ``date`` so whole partitions are pruned.
    """
    has_date = "date" in table.columns and time_col != "date"
    if start is not None:
        start = F.lit(start).cast("timestamp")
        table = table.where(F.col(time_col) >= start)
        if has_date:
            table = table.where(F.col("date") >= F.to_date(start))
    if end is not None:
        end = F.lit(end).cast("timestamp")
        table = table.where(F.col(time_col) < end)
        if has_date:
            table = table.where(F.col("date") <= F.to_date(end))
    return table
