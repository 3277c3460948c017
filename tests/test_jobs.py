"""Job-level behaviour: estimates within their error bound, forecast
quality, KPI table refreshes, retention and stable dimension keys."""

import datetime as dt
import os

from pyspark.sql import functions as F

import oracle
from citypulse.operators import dimensions, performance, weather
from citypulse.plans import forecasting, transit, transit_sql, usage_dashboards
from citypulse.plans import kept as kept_plans
from citypulse.plans.store import Store
from citypulse.plans.weather_jobs import refresh_weather_kpis
from citypulse.sources.tables import read_table


def test_distinct_vehicle_estimates_stay_within_five_percent(spark):
    folder = oracle.data_dir("sf0.01")
    est = usage_dashboards.approx_route_unique_vehicles(spark, folder)
    exact = kept_plans.hourly_performance(spark, folder).select("hour_ts", "route_id", "unique_vehicles", "total_trips")
    rows = est.join(exact, ["hour_ts", "route_id"], "full_outer").collect()
    assert rows and all(r["unique_vehicles"] is not None and r["unique_vehicles_est"] is not None for r in rows)
    for r in rows:
        assert abs(r["unique_vehicles_est"] - r["unique_vehicles"]) <= 0.05 * r["unique_vehicles"]
    by_hour = usage_dashboards.approx_active_vehicles_by_hour(spark, folder).join(
        usage_dashboards.vehicles_by_hour(spark, folder), "hour").collect()
    assert len(by_hour) == 24
    for r in by_hour:
        assert abs(r["vehicles_est"] - r["vehicles"]) <= 0.05 * r["vehicles"]


def test_next_day_forecast_quality_and_rerun(spark):
    folder = oracle.data_dir("sf0.01")
    preds = forecasting.next_day_forecast(spark, folder).toPandas()
    feats = forecasting.forecast_features(spark, folder).toPandas()
    assert len(preds) == len(feats) and (preds.predicted_trips >= 0).all()
    assert set(preds.model_version) == {"rf_v2"}
    training = forecasting.training_set_prepare(spark, folder).select("label", "unique_vehicles").toPandas()
    assert preds.predicted_trips.max() <= training.label.max() and preds.predicted_trips.nunique() > 1
    single = preds.merge(feats[feats.unique_vehicles == 1], on=["forecast_date", "route_id", "hour"])
    assert abs(single.predicted_trips.median() - training.label[training.unique_vehicles == 1].median()) <= 3
    merged = preds.merge(feats, on=["forecast_date", "route_id", "hour"])
    assert merged[["predicted_trips", "unique_vehicles"]].rank().corr().iloc[0, 1] >= 0.5
    assert not preds.duplicated(["forecast_date", "route_id", "hour"]).any()


def test_publishing_twice_replaces_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "w"))
    rows = spark.createDataFrame([(dt.date(2026, 3, 30), "1", 8, 5, "rf_v1")],
                                 "forecast_date date, route_id string, hour int, predicted_trips int, model_version string")
    forecasting.publish(store, rows)
    forecasting.publish(store, rows.withColumn("predicted_trips", F.lit(7)).withColumn("model_version", F.lit("rf_v2")))
    assert [tuple(r) for r in store.read("fact_route_predictions").collect()] == [(dt.date(2026, 3, 30), "1", 8, 7, "rf_v2")]


def test_weather_refresh_keeps_route_kpis_and_older_dates(spark, tmp_path):
    folder = oracle.data_dir("sf0.001")
    store = Store(spark, str(tmp_path / "w"), {"kpi_daily": "kpi_date"})
    daily = performance.route_performance_daily(kept_plans.usage_facts(spark, folder))
    route_rows = performance.route_kpi_daily(daily).checkpoint(eager=True)
    old_weather = spark.createDataFrame([(dt.date(2026, 3, 1), None, None, "avg_temp_day", 1.0, dt.datetime(2026, 3, 2))],
                                        "kpi_date date, route_id string, stop_id string, metric_name string, "
                                        "metric_value double, computed_at timestamp").withColumn(
        "metric_value", F.col("metric_value").cast("decimal(18,4)"))
    store.overwrite_all("kpi_daily", route_rows.unionByName(old_weather))
    facts = weather.weather_facts(read_table(spark, folder, "weather_readings"))
    for _ in range(2):  # a rerun changes nothing
        refresh_weather_kpis(store, facts, "2026-03-30 00:00:00")
    stored = store.read("kpi_daily")
    assert stored.where(F.col("route_id").isNotNull()).count() == route_rows.count()
    assert stored.where(F.col("kpi_date") == dt.date(2026, 3, 1)).count() == 1
    window = stored.where(F.col("route_id").isNull() & (F.col("kpi_date") >= dt.date(2026, 3, 23)))
    assert window.count() == weather.weather_kpi_daily(facts, "2026-03-30 00:00:00").count()
    assert window.groupBy("kpi_date", "metric_name").count().where("count > 1").count() == 0


def test_weather_type_keys_are_stable(spark):
    folder = oracle.data_dir("sf0.001")
    readings = read_table(spark, folder, "weather_readings")
    labels = read_table(spark, folder, "weather_codes")
    first = dimensions.dim_weather_type(readings.where(F.col("weather_code") < "5"), labels)
    both = dimensions.dim_weather_type(readings, labels, first)
    keys = {r["weather_code"]: r["weather_key"] for r in first.collect()}
    got = {r["weather_code"]: r["weather_key"] for r in both.collect()}
    assert all(got[c] == k for c, k in keys.items())
    assert len(set(got.values())) == len(got) and min(got.values()) > 0
    observed = {r[0] for r in readings.select("weather_code").where("weather_code is not null").distinct().collect()}
    assert set(got) == observed


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_only_hours_with_new_facts_are_recomputed(spark, tmp_path):
    folder = oracle.data_dir("sf0.001")
    store = Store(spark, str(tmp_path / "w"), transit.USAGE_PARTITIONS)
    pings = read_table(spark, folder, "vehicle_pings")
    routes = transit.route_dim(spark, folder)
    early = pings.where("recorded_at < '2026-03-10 12:00:00'")
    transit.load_usage(store, early, routes, None)
    transit.refresh_hourly_performance(store, transit.batch_hours(early))
    path = store.path("fact_route_performance")
    before = _files(path)
    transit.refresh_hourly_performance(store, transit.batch_hours(early))
    assert _files(path) == before
    # facts stored by a run that stopped before its performance was written
    transit.load_usage(store, pings, routes, None)
    transit.refresh_hourly_performance(store, transit.batch_hours(pings))
    assert {f for f in before if "date=2026-03-05" in f} <= _files(path)
    assert oracle.compare(store.read("fact_route_performance").select(*performance.HOURLY_COLUMNS),
                          transit_sql.ROUTE_PERFORMANCE_HOURLY_SQL, folder) > 0


def test_jobs_without_rows_return_empty_tables(spark, tmp_path):
    folder = oracle.data_dir("sf0.001")
    store = Store(spark, str(tmp_path / "w"), transit.USAGE_PARTITIONS)
    none = read_table(spark, folder, "vehicle_pings").where("id < 0")
    transit.load_usage(store, none, transit.route_dim(spark, folder), None)
    transit.refresh_hourly_performance(store, transit.batch_hours(none))
    assert store.read("fact_transport_usage").isEmpty() and store.read("fact_route_performance").isEmpty()
