"""Structured Streaming versions of the incremental jobs.

Each stream reads a landing table with an explicit schema and hands every
micro-batch to the same functions the batch jobs use (``foreachBatch``).
The stream checkpoint records which input files were consumed; every batch
step is keyed or recomputed from stored rows, so a batch replayed after a
failure writes the same state again: no loss, no duplicates.

``trigger(availableNow=True)`` consumes what has landed and stops, which is
how a scheduled incremental run uses a stream; a long-running deployment
uses a processing-time trigger instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import dimensions, weather
from citypulse.operators.performance import HOURLY_COLUMNS
from citypulse.operators.polls import STAGING_COLUMNS
from citypulse.operators.usage import USAGE_COLUMNS
from citypulse.plans.defaults import DEFAULT_AS_OF
from citypulse.plans.ingest import INGEST_PARTITIONS, run_poll_ingest
from citypulse.plans.store import Store
from citypulse.plans.usage_load import (
    USAGE_PARTITIONS,
    load_usage,
    refresh_hourly_performance,
    route_dim,
    stop_dim,
)
from citypulse.plans.weather_jobs import WEATHER_PARTITIONS, merge_observations_into
from citypulse.session import new_run_dir, use_utc
from citypulse.sources.tables import read_table, table_path


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream with a fixed schema. A table that
    is one local Parquet file streams its folder, filtered to that file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed every available micro-batch to ``handle`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def poll_ingest_stream(store: Store, source: DataFrame) -> None:
    run_stream(source, lambda batch, _: run_poll_ingest(store, batch), store.path("_checkpoints/polls"))


def vehicle_usage_stream(store: Store, source: DataFrame, dim_route: DataFrame, dim_stop: DataFrame) -> None:
    """Per batch: new calendar hours, then facts of unseen vehicle-hours."""
    def handle(batch: DataFrame, _: int) -> None:
        batch = batch.checkpoint(eager=True)
        store.insert_new("dim_time", dimensions.dim_time(batch), ["time_key"])
        load_usage(store, batch, dim_route, dim_stop)

    run_stream(source, handle, store.path("_checkpoints/usage"))


def route_performance_stream(store: Store, usage_source: DataFrame) -> None:
    """Per batch of stored usage rows: recompute the hours it touched."""
    def handle(batch: DataFrame, _: int) -> None:
        refresh_hourly_performance(store, batch.select("hour_ts", "date"))

    run_stream(usage_source, handle, store.path("_checkpoints/performance"))


def weather_facts_stream(store: Store, source: DataFrame, as_of: str, horizon_days: int = 2) -> None:
    """Per batch: quarantine, drop payloads past the lateness horizon, merge
    observations, rebuild the facts of the touched hours. The receipts written last
    tell later batches what had been observed when; weather brings a few an hour."""
    def handle(batch: DataFrame, _: int) -> None:
        batch = batch.checkpoint(eager=True)
        store.insert_new("quarantine", weather.quarantine_unparseable(batch, "weather_payloads"), ["source_table", "id", "reason"])
        parsed = weather.parse_observations(batch, as_of).checkpoint(eager=True)
        kept = weather.drop_late(parsed, store.read("weather_receipts"), horizon_days)
        merged = merge_observations_into(store, kept)
        hours = merged.select(F.date_trunc("hour", "recorded_at").alias("hour_ts")).distinct().withColumn(
            "date", F.to_date("hour_ts")
        )
        obs = store.touched("weather_observations", hours)
        if obs is None:  # nothing readable has arrived yet
            return
        obs = obs.withColumn("hour_ts", F.date_trunc("hour", "recorded_at"))
        obs = obs.join(F.broadcast(hours), ["hour_ts", "date"], "left_semi").drop("hour_ts")
        facts = weather.hourly_facts_from_observations(obs).withColumn("date", F.to_date("hour_ts"))
        store.merge("fact_weather_conditions", facts, ["location_code", "hour_ts"])
        store.append("weather_receipts", weather.receipts(parsed).coalesce(1))

    run_stream(source, handle, store.path("_checkpoints/weather"))


def _schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema


def stream_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll responses ingested as a stream; returns the staging table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "stream-polls"), INGEST_PARTITIONS)
    source = stream_source(spark, table_path(data_dir, "vehicle_polls"), _schema(spark, data_dir, "vehicle_polls"))
    poll_ingest_stream(store, source)
    return store.read("vehicle_staging").select(*STAGING_COLUMNS)


def stream_vehicle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage facts kept current from the ping stream; returns the usage table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "stream-usage"), USAGE_PARTITIONS)
    source = stream_source(spark, table_path(data_dir, "vehicle_pings"), _schema(spark, data_dir, "vehicle_pings"))
    vehicle_usage_stream(store, source, route_dim(spark, data_dir), stop_dim(spark, data_dir))
    return store.read("fact_transport_usage").select(*USAGE_COLUMNS)


def stream_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage facts streamed from the pings, then hourly route performance
    streamed from the stored usage rows; returns the performance table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "stream-performance"), USAGE_PARTITIONS)
    source = stream_source(spark, table_path(data_dir, "vehicle_pings"), _schema(spark, data_dir, "vehicle_pings"))
    vehicle_usage_stream(store, source, route_dim(spark, data_dir), stop_dim(spark, data_dir))
    usage_path = store.path("fact_transport_usage")
    usage_source = stream_source(spark, usage_path, spark.read.parquet(usage_path).schema)
    route_performance_stream(store, usage_source)
    return store.read("fact_route_performance").select(*HOURLY_COLUMNS)


def stream_weather_facts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly weather facts kept current from the payload stream."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "stream-weather"), WEATHER_PARTITIONS)
    source = stream_source(spark, table_path(data_dir, "weather_payloads"), _schema(spark, data_dir, "weather_payloads"))
    weather_facts_stream(store, source, as_of)
    return store.read("fact_weather_conditions").select("hour_ts", *weather.MEASURES, "weather_code")
