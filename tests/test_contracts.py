"""Rounding, repeated runs and first runs without a readable payload. All
payloads here are made up, some of them unreadable on purpose."""

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F
from citypulse.operators import dashboards
from citypulse.plans import usage_dashboards, weather_jobs

AT = dt.datetime(2026, 3, 10, 5, 0)
PAYLOAD = "id string, received_at timestamp, source string, payload string"


def test_weather_chain_repeats_and_starts_without_readable_payloads(spark, store):
    bad = spark.createDataFrame([("b", AT, "s", "{cut")], PAYLOAD)
    good = spark.createDataFrame(
        [("g", AT, "s", json.dumps({"current_weather": {"time": "2026-03-10T05:00", "temperature": 2.3449999996}}))], PAYLOAD
    )
    for payloads in (bad, bad, good, good.unionByName(bad)):
        weather_jobs.run_weather_chain(store, payloads, "2026-03-11 00:00:00")
    assert store.read("quarantine").count() == 1
    assert [r["temperature_c"] for r in store.read("weather_observations").collect()] == [Decimal("2.34")]


def test_small_groups_are_counted_exactly(spark):
    rows = spark.range(20_000).select(
        F.lit(AT).alias("hour_ts"), (F.col("id") / 10).cast("int").cast("string").alias("route_id"), F.col("id").cast("string").alias("vehicle_id")
    )
    found = dashboards.approx_route_unique_vehicles(rows)
    assert found.where("abs(unique_vehicles_est - 10) > 0.5").count() == 0


def test_dashboards_without_stops_do_not_search_for_them(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = usage_dashboards.top_routes(spark, folder)._jdf.queryExecution().toString()
    assert "gtfs_stops" not in plan
