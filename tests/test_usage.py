"""Usage facts: first ping per vehicle-hour, route fallback, batches and reruns."""

from pyspark.sql import functions as F

import helpers as h
from citypulse.operators import dimensions, performance, usage
from citypulse.plans.transit import USAGE_PARTITIONS, run_realtime_load
from citypulse.plans.store import Store


def _dims(spark):
    return dimensions.dim_route(h.routes(spark)), dimensions.dim_stop(h.stops(spark))


def _rows(df):
    return sorted((r["ping_id"], r["route_id"], r["stop_id"], r["vehicle_id"]) for r in df.collect())


def test_first_ping_per_vehicle_hour_and_route_fallback(spark):
    dim_route, dim_stop = _dims(spark)
    p = h.pings(spark, [
        h.ping(1, "V1", "NVT_1", "2026-03-02 10:05:00"),
        h.ping(2, "V1", "NVT_1", "2026-03-02 10:55:00"),   # same vehicle-hour: dropped
        h.ping(3, "", "NVT_2", "2026-03-02 10:10:00"),     # '' is an ordinary id
        h.ping(4, "", "NVT_2", "2026-03-02 10:20:00"),
        h.ping(5, None, "NVT_9", "2026-03-02 10:10:00"),   # NULL vehicles are never merged
        h.ping(6, None, None, "2026-03-02 10:10:00"),
        h.ping(7, "V2", "nvt_1", "2026-03-02 10:10:00"),   # lower-case prefix: not a route
        h.ping(8, "V3", "NVT_1", "2026-03-02 10:10:00", lat=None),  # no location: not a fact
        h.ping(9, "V4", "NVT_NVT_1", "2026-03-02 11:00:00", lat="0.000000", lon="0.000000"),
    ])
    got = _rows(usage.transport_usage(p, dim_route, dim_stop))
    assert got == [
        (1, "1", "S1", "V1"), (3, "2", "S1", ""), (5, "UNKNOWN", "S1", None), (6, "UNKNOWN", "S1", None),
        (7, "UNKNOWN", "S1", "V2"), (9, "1", "S1", "V4"),
    ]


def test_stored_vehicle_hours_are_never_added_again(spark):
    dim_route, dim_stop = _dims(spark)
    first = h.pings(spark, [h.ping(10, "V1", "NVT_1", "2026-03-02 10:30:00")])
    stored = usage.transport_usage(first, dim_route, dim_stop)
    later = h.pings(spark, [h.ping(11, "V1", "NVT_1", "2026-03-02 10:01:00"),   # late arrival, same hour
                            h.ping(12, "V1", "NVT_1", "2026-03-02 11:01:00")])
    assert _rows(usage.transport_usage(later, dim_route, dim_stop, stored)) == [(12, "1", "S1", "V1")]


def test_loading_in_id_order_batches_equals_one_batch(spark, tmp_path):
    dim_route, dim_stop = _dims(spark)
    rows = [h.ping(i, f"V{i % 4}", f"NVT_{1 + i % 2}", f"2026-03-0{2 + i % 2} {8 + i % 5:02d}:{i % 60:02d}:00")
            for i in range(1, 60)]
    rows.append(h.ping(60, None, "NVT_1", "2026-03-02 09:00:00"))
    staged = h.pings(spark, rows)
    one = Store(spark, str(tmp_path / "one"), USAGE_PARTITIONS)
    run_realtime_load(one, staged, dim_route, dim_stop)
    many = Store(spark, str(tmp_path / "many"), USAGE_PARTITIONS)
    for upto in (13, 29, 30, 47, None):
        run_realtime_load(many, staged, dim_route, dim_stop, up_to_id=upto)
    assert run_realtime_load(many, staged, dim_route, dim_stop) == 0  # nothing left to consume
    for table in ("fact_transport_usage", "fact_route_performance", "dim_time"):
        a = sorted(map(tuple, one.read(table).drop("date").collect()))
        b = sorted(map(tuple, many.read(table).drop("date").collect()))
        assert a == b, table
    expected = performance.route_performance_hourly(usage.transport_usage(staged, dim_route, dim_stop))
    assert sorted(map(tuple, expected.collect())) == sorted(
        map(tuple, one.read("fact_route_performance").select(*performance.HOURLY_COLUMNS).collect()))


def test_rerun_after_a_stop_changes_nothing(spark, tmp_path):
    dim_route, dim_stop = _dims(spark)
    staged = h.pings(spark, [h.ping(i, f"V{i % 3}", "NVT_1", f"2026-03-02 1{i % 4}:00:00") for i in range(1, 20)])
    store = Store(spark, str(tmp_path / "w"), USAGE_PARTITIONS)
    run_realtime_load(store, staged, dim_route, dim_stop)
    before = sorted(map(tuple, store.read("fact_transport_usage").collect()))
    # a stop after the facts were written but before the mark: replay the same batch
    from citypulse.plans.transit import load_usage
    load_usage(store, staged, dim_route, dim_stop)
    assert sorted(map(tuple, store.read("fact_transport_usage").collect())) == before


def test_daily_mean_delay_rounds_half_away_from_zero(spark):
    rows = spark.createDataFrame(
        [("2026-03-02 10:00:00", "1", "V1", 2), ("2026-03-02 11:00:00", "1", "V2", 3),
         ("2026-03-02 10:00:00", "2", "V1", -2), ("2026-03-02 11:00:00", "2", "V2", -3),
         ("2026-03-02 10:00:00", "3", "V1", None)],
        "hour_ts string, route_id string, vehicle_id string, delay_seconds int",
    ).withColumn("hour_ts", F.to_timestamp("hour_ts"))
    got = {r["route_id"]: r["avg_delay_seconds"] for r in performance.route_performance_daily(rows).collect()}
    assert got == {"1": 3, "2": -3, "3": None}
