"""Warehouse load with surrogate keys, past-date training rows, delay risk and
weather regression over landed tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from citypulse.operators.regression import TERMS, weather_usage_regression
from citypulse.operators.weather import MEASURES
from citypulse.plans import forecasting, kept
from citypulse.plans.warehouse import star_schema_load


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_holds_every_usage_fact_once_and_repeats(spark, tmp_path, scale):
    data_dir, folder = oracle.data_dir(scale), str(tmp_path / "star")
    first = _sorted(star_schema_load(spark, data_dir, folder=folder), ["ping_id"])
    again = _sorted(star_schema_load(spark, data_dir, folder=folder), ["ping_id"])
    pd.testing.assert_frame_equal(first, again)
    usage = _sorted(kept.usage_facts(spark, data_dir), ["ping_id"])
    same = ["ping_id", "route_id", "stop_id", "vehicle_id", "delay_seconds"]
    pd.testing.assert_frame_equal(first[same], usage[same], check_dtype=False)
    assert set(first.loc[first.route_id == "UNKNOWN", "route_key"]) <= {0}
    for key, value in (("route_key", "route_id"), ("stop_key", "stop_id"), ("weather_key", "weather_code")):
        pairs = first[[key, value]].dropna().drop_duplicates()
        assert pairs[key].is_unique and pairs[value].is_unique


def test_past_rows_equal_the_features_of_their_date(spark):
    data_dir = oracle.data_dir("sf0.001")
    exported = forecasting.demand_training_export(spark, data_dir)
    for day in ("2026-03-16", "2026-03-28"):
        got = _sorted(exported.where(F.col("service_date") == day).drop("total_trips"), ["route_id", "hour"])
        want = _sorted(forecasting.forecast_features(spark, data_dir, day), ["route_id", "hour"])
        pd.testing.assert_frame_equal(got.rename(columns={"service_date": "forecast_date"}), want)
    trips = kept.hourly_performance(spark, data_dir).select(
        F.to_date("hour_ts").alias("service_date"), "route_id", F.hour("hour_ts").alias("hour"), F.col("total_trips").alias("seen"))
    both = exported.join(trips, ["service_date", "route_id", "hour"], "left")
    assert both.where(F.col("total_trips") != F.coalesce("seen", F.lit(0))).isEmpty()


def test_retrained_model_beats_the_vehicle_count(spark):
    scored = forecasting.demand_model_retrain(spark, oracle.data_dir("sf0.01")).toPandas()
    error = ((scored.predicted_trips - scored.actual_trips) ** 2).mean()
    assert error < ((scored.unique_vehicles - scored.actual_trips) ** 2).mean()
    assert scored.predicted_trips.min() >= 0


def test_risk_ranks_delayed_hours_higher(spark):
    scored = forecasting.delay_risk_forecast(spark, oracle.data_dir("sf0.01")).toPandas()
    assert scored.risk.between(0, 1).all()
    high = scored.high_delay.sum()
    above = scored.risk.rank()[scored.high_delay].sum() - high * (high + 1) / 2
    assert above / (high * (len(scored) - high)) >= 0.65


def _regression(spark, trips, weather):
    """Fits over made-up hours: ``trips`` as (hour, route, trips), ``weather`` as
    one tuple of measures for each hour."""
    at = F.timestamp_seconds(F.col("h") * 3600).alias("hour_ts")
    performance = spark.createDataFrame(trips, "h long, route_id string, total_trips long").select(at, "route_id", "total_trips")
    facts = spark.createDataFrame(
        [(h, *values) for h, values in enumerate(weather)], "h long, " + ", ".join(f"{m} double" for m in MEASURES)
    ).select(F.lit("METRO_CENTRAL").alias("location_code"), at, *MEASURES, F.lit("1").alias("weather_code"))
    out = weather_usage_regression(performance, facts).toPandas()
    return {k: g.set_index("term").loc[TERMS] for k, g in out.groupby(out.route_id.fillna("all"))}


def test_regression_equals_least_squares_and_knows_when_there_is_none(spark):
    rng = np.random.default_rng(3)
    weather = [tuple(float(v) for v in rng.integers(0, 50, 4)) for _ in range(30)] + [(None, 1.0, 1.0, 1.0)]
    trips = [(h, "steady", 2) for h in range(30)] + [(h, "some", int(rng.integers(1, 9))) for h in range(0, 30, 3)]
    got = _regression(spark, trips + [(30, "uncounted", 5)], weather)
    x = np.column_stack([np.ones(30), np.array(weather[:30])])
    y = np.zeros(30)
    for h, route, n in trips:
        y[h] += n * (route == "some")
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(got["some"].coefficient.astype(float), want)
    assert np.allclose(got["all"].coefficient.astype(float), want + np.array([2, 0, 0, 0, 0]))
    assert got["steady"].coefficient.isna().all() and got["uncounted"].r_squared.isna().all()
    assert set(got["uncounted"].hours) == {30}
    dependent = _regression(spark, trips, [(a, b, a + b, d) for a, b, _, d in weather[:30]])
    assert dependent["some"].coefficient.isna().all()
