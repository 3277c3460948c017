"""Streams over several landed files, stopped and restarted, equal the
batch results."""

import os
import shutil
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from citypulse.operators import dimensions, performance, usage, weather
from citypulse.plans.store import Store
from citypulse.plans.transit import USAGE_PARTITIONS
from citypulse.plans.weather_jobs import WEATHER_PARTITIONS
from citypulse.sources.tables import read_table
from citypulse.streaming import jobs


def _land_in_parts(df, order, folder, parts):
    """Write ``df`` as ``parts`` files in ``order``; returns their paths."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part-{p:03d}"
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_in_two_runs(spark, df, order, tmp_path, run):
    """Land half the files, stream, land the rest, restart the stream."""
    staged = tmp_path / "landing"
    staging = tmp_path / "parts"
    paths = _land_in_parts(df, order, str(staging), 4)
    staged.mkdir()
    landed_at = time.time() - 3600
    for i, p in enumerate(paths):
        for f in (staging / p.split("/")[-1]).glob("*.parquet"):
            target = staged / f"{i:03d}-{f.name}"
            shutil.copy(f, target)
            # files are consumed in landing (modification time) order
            os.utime(target, (landed_at + 10 * i, landed_at + 10 * i))
        if i == 1:
            run(jobs.stream_source(spark, str(staged), df.schema, max_files=1))
    run(jobs.stream_source(spark, str(staged), df.schema, max_files=1))


def test_usage_stream_equals_batch(spark, tmp_path):
    folder = oracle.data_dir("sf0.001")
    pings = read_table(spark, folder, "vehicle_pings")
    dim_route = dimensions.dim_route(read_table(spark, folder, "gtfs_routes"))
    dim_stop = dimensions.dim_stop(read_table(spark, folder, "gtfs_stops"))
    store = Store(spark, str(tmp_path / "w"), USAGE_PARTITIONS)
    _stream_in_two_runs(spark, pings, ["id"], tmp_path,
                        lambda src: jobs.vehicle_usage_stream(store, src, dim_route, dim_stop))
    got = sorted(map(tuple, store.read("fact_transport_usage").select(*usage.USAGE_COLUMNS).collect()))
    want = sorted(map(tuple, usage.transport_usage(pings, dim_route, dim_stop).collect()))
    assert got == want
    usage_path = store.path("fact_transport_usage")
    jobs.route_performance_stream(store, jobs.stream_source(spark, usage_path, spark.read.parquet(usage_path).schema))
    perf = sorted(map(tuple, store.read("fact_route_performance").select(*performance.HOURLY_COLUMNS).collect()))
    assert perf == sorted(map(tuple, performance.route_performance_hourly(usage.transport_usage(pings, dim_route, dim_stop)).collect()))


def test_weather_stream_equals_batch(spark, tmp_path):
    folder = oracle.data_dir("sf0.01")
    raw = read_table(spark, folder, "weather_payloads")
    store = Store(spark, str(tmp_path / "w"), WEATHER_PARTITIONS)
    _stream_in_two_runs(spark, raw, ["received_at", "id"], tmp_path,
                        lambda src: jobs.weather_facts_stream(store, src, "2026-03-30 00:00:00"))
    got = sorted(map(tuple, store.read("fact_weather_conditions").select(*weather.FACT_COLUMNS).collect()))
    kept = weather.drop_late(weather.parse_observations(raw, "2026-03-30 00:00:00"))
    want = weather.hourly_facts_from_observations(weather.merge_observations(kept))
    assert got == sorted(map(tuple, want.select(*weather.FACT_COLUMNS).collect()))
