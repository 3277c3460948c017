"""The kept warehouse: what it reads, and that refreshing it in any steps gives
the same summary as counting all facts at once."""

import datetime as dt
import os
import random

import helpers as h
import oracle
from citypulse.operators import rollups
from citypulse.operators.dimensions import dim_route, dim_stop
from citypulse.plans import kept, quality_jobs, transit, transit_sql, usage_dashboards
from citypulse.plans.store import Store
from citypulse.plans.usage_load import USAGE_PARTITIONS
from citypulse.sources.tables import warehouse_scan

SUMMARY = ["grain", "period_start", "route_id", "events", "vehicles", "delayed", "delay_total"]


def made_up_pings(spark, count=400):
    """Pings of some vehicles over two months, in random order of arrival."""
    rng = random.Random(4)
    rows = []
    for i in range(count):
        day = rng.choice(["2026-02-27", "2026-02-28", "2026-03-01", "2026-03-02", "2026-03-31"])
        vehicle = rng.choice([None, "", *(f"V{k}" for k in range(90))])
        rows.append(h.ping(i, vehicle, rng.choice(["NVT_1", "NVT_2", "?"]), f"{day} {rng.randint(0, 23):02d}:10:00", delay=rng.choice([None, 3, -8, 40])))
    return h.pings(spark, rows)


def summary(store):
    return sorted(map(tuple, store.read("usage_summary").select(*SUMMARY).collect()), key=str)


def test_steps_give_the_same_summary_and_reruns_change_nothing(spark, tmp_path):
    pings, routes, stops = made_up_pings(spark), dim_route(h.routes(spark)), dim_stop(h.stops(spark))
    whole, steps = (Store(spark, str(tmp_path / name), USAGE_PARTITIONS) for name in ("whole", "steps"))
    kept.refresh(whole, pings, routes, stops)
    for low, high in ((0, 150), (150, 160), (160, 399), (399, 400)):
        kept.refresh(steps, pings.where(f"id >= {low} and id < {high}"), routes, stops)
    facts = whole.read("fact_transport_usage").toPandas()
    found = summary(whole)
    assert len({r[0] for r in found}) == 4
    # the first ping to arrive stands for a vehicle-hour, whatever the steps
    assert found == summary(steps)
    for grain, start, route, events, vehicles, delayed, total in found:
        days = {"hour": 0, "day": 1, "week": 7, "month": 31}[grain]
        own = facts if route is None else facts[facts.route_id == route]
        own = own[own.hour_ts == start] if grain == "hour" else own[(own.hour_ts >= start) & (own.hour_ts < start + dt.timedelta(days))]
        own = own[own.hour_ts.dt.month == start.month] if grain == "month" else own
        assert (events, vehicles, delayed) == (len(own), own.vehicle_id.nunique(), own.delay_seconds.count())
        assert (total or 0) == own.delay_seconds.sum()
    files = {f for _, _, names in os.walk(tmp_path) for f in names}
    kept.refresh(steps, pings, routes, stops)
    assert summary(steps) == found
    assert {f for f in files if "usage" in f} <= {f for _, _, names in os.walk(tmp_path) for f in names}


def test_a_stopped_run_is_made_up_for(spark, tmp_path, monkeypatch):
    pings, routes, stops = made_up_pings(spark, 80), dim_route(h.routes(spark)), dim_stop(h.stops(spark))
    store, whole = (Store(spark, str(tmp_path / name), USAGE_PARTITIONS) for name in ("stopped", "whole"))
    kept.refresh(store, pings.where("id < 30"), routes, stops)
    original = store.put

    def stop_at_summary(name, rows):
        if name == "usage_summary":
            raise RuntimeError("stopped")
        original(name, rows)

    store.put = stop_at_summary
    try:
        kept.refresh(store, pings, routes, stops)
    except RuntimeError:
        pass
    store.put = original
    kept.refresh(store, pings, routes, stops)
    kept.refresh(whole, pings, routes, stops)
    assert summary(store) == summary(whole)


def test_only_new_files_are_loaded_and_a_rewritten_folder_starts_anew(spark, tmp_path):
    folder = tmp_path / "landing"
    h.routes(spark).write.parquet(str(folder / "gtfs_routes.parquet"))
    h.stops(spark).write.parquet(str(folder / "gtfs_stops.parquet"))
    pings = made_up_pings(spark, 60)
    path = str(folder / "vehicle_pings.parquet")
    pings.where("id < 40").coalesce(1).write.parquet(path)
    first = kept.kept_warehouse(spark, str(folder))
    assert kept.kept_warehouse(spark, str(folder)).root == first.root
    assert first.read("loaded_files").count() == 1
    pings.where("id >= 40").coalesce(1).write.mode("append").parquet(path)
    assert kept.kept_warehouse(spark, str(folder)).root == first.root
    assert first.read("loaded_files").count() == 2
    events = rollups.overall(kept.usage_summary(spark, str(folder)), "month").groupBy().sum("events").first()[0]
    assert events == first.read("fact_transport_usage").count()
    pings.where("id < 10").write.mode("overwrite").parquet(path)
    assert kept.kept_warehouse(spark, str(folder)).root != first.root
    assert kept.usage_facts(spark, str(folder)).count() <= 10


def test_rules_are_counted_during_the_load(spark):
    folder = oracle.data_dir("odd")
    counted = kept.kept_warehouse(spark, folder).read("load_quality").groupBy("rule_name").agg({"failed": "sum"}).collect()
    report = quality_jobs.data_quality_report(spark, folder).where("table_name = 'vehicle_pings'").collect()
    assert dict(map(tuple, counted)) == {r["rule_name"]: r["failed_count"] for r in report}


def test_dashboards_read_neither_pings_nor_other_dates(spark):
    folder = oracle.data_dir("sf0.001")
    for job in (usage_dashboards.usage_trend, usage_dashboards.top_routes, usage_dashboards.vehicles_by_hour, transit.load_summary):
        assert "vehicle_pings" not in job(spark, folder)._jdf.queryExecution().toString()
    plan = usage_dashboards.dashboard_slice(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "vehicle_pings" not in plan
    assert "PartitionFilters: [isnotnull(date" in plan and "2026-03-09" in plan
    facts = kept.usage_facts(spark, folder)
    some = warehouse_scan(facts, "hour_ts", "2026-03-10 05:00:00", "2026-03-11 00:00:00")
    assert some.count() == facts.where("hour_ts >= '2026-03-10 05:00:00' and hour_ts < '2026-03-11'").count() > 0


def test_summary_matches_reference_sql(spark):
    for scale in ("sf0.001", "odd"):
        assert oracle.compare(transit.dashboard_summary_refresh(spark, oracle.data_dir(scale)), transit_sql.DASHBOARD_SUMMARY_REFRESH_SQL, oracle.data_dir(scale)) > 0
