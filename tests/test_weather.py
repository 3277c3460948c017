"""Weather payload parsing, fact reloads, KPI window and the lateness horizon.
The payloads below are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from citypulse.operators import weather

AS_OF = "2026-03-30 00:00:00"
PAYLOAD = "id string, received_at timestamp, source string, payload string"


def _payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD)


def _obs(spark, payload):
    rows = _payloads(spark, [("p1", dt.datetime(2024, 1, 1, 1, 20), "OPEN_METEO", payload)])
    return weather.parse_observations(rows, AS_OF).collect()


SAMPLE = json.dumps({
    "current_weather": {"time": "2024-01-01T01:15", "temperature": 0.0, "windspeed": 3.2, "weathercode": 61},
    "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [1.5, 0.2],
               "relative_humidity_2m": [80, 85], "precipitation": [0.0, 0.4], "wind_speed_10m": [2.9, 3.1]},
})


def test_zero_is_a_value_and_hourly_values_follow_the_hour(spark):
    (o,) = _obs(spark, SAMPLE)
    assert o["recorded_at"] == dt.datetime(2024, 1, 1, 1, 15)
    assert float(o["temperature_c"]) == 0.0 and float(o["humidity_pct"]) == 85.0
    assert float(o["precipitation_mm"]) == 0.4 and float(o["wind_speed_ms"]) == 3.2
    assert o["weather_code"] == "61"


def test_without_current_weather_hourly_index_zero_is_used(spark):
    p = json.loads(SAMPLE)
    del p["current_weather"]
    (o,) = _obs(spark, json.dumps(p))
    assert o["recorded_at"] == dt.datetime(2024, 1, 1, 0, 0)
    assert float(o["temperature_c"]) == 1.5 and float(o["humidity_pct"]) == 80.0
    assert o["weather_code"] is None


def test_trailing_z_and_null_elements(spark):
    p = json.loads(SAMPLE)
    p["current_weather"]["time"] = "2024-01-01T01:45Z"
    p["current_weather"]["temperature"] = None
    p["hourly"]["temperature_2m"] = [1.5, None]
    (o,) = _obs(spark, json.dumps(p))
    assert o["recorded_at"] == dt.datetime(2024, 1, 1, 1, 45)
    assert o["temperature_c"] is None


def test_half_way_values_round_away_from_zero(spark):
    p = json.loads(SAMPLE)
    p["current_weather"]["temperature"] = 2.675
    p["current_weather"]["windspeed"] = -0.125
    (o,) = _obs(spark, json.dumps(p))
    assert str(o["temperature_c"]) == "2.68" and str(o["wind_speed_ms"]) == "-0.13"


def test_unreadable_payloads_are_quarantined(spark):
    rows = _payloads(spark, [("ok", dt.datetime(2024, 1, 1), "S", SAMPLE), ("bad", dt.datetime(2024, 1, 1), "S", '{"a": '),
                             ("arr", dt.datetime(2024, 1, 1), "S", "[1, 2]"), ("junk", dt.datetime(2024, 1, 1), "S", '{"a": 1} x')])
    assert sorted(r["id"] for r in weather.quarantine_unparseable(rows, "weather_payloads").collect()) == ["arr", "bad", "junk"]
    assert [r["payload_id"] for r in weather.parse_observations(rows, AS_OF).collect()] == ["ok"]


def test_latest_received_payload_wins_per_observation_time(spark):
    rows = _payloads(spark, [("a", dt.datetime(2024, 1, 1, 1, 20), "S", SAMPLE),
                             ("b", dt.datetime(2024, 1, 1, 1, 25), "S", SAMPLE.replace("3.2", "4.4"))])
    (o,) = weather.merge_observations(weather.parse_observations(rows, AS_OF)).collect()
    assert o["payload_id"] == "b" and float(o["wind_speed_ms"]) == 4.4


def test_facts_take_the_latest_reading_whole(spark):
    readings = spark.createDataFrame([
        ("o1", "METRO_CENTRAL", 1.0, 50.0, 2.0, 0.0, "1", dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 0, 5), "S"),
        ("o2", "METRO_CENTRAL", None, 60.0, None, 0.1, None, dt.datetime(2026, 3, 2, 0, 15), dt.datetime(2026, 3, 2, 0, 20), "S"),
        ("o3", "METRO_CENTRAL", 9.0, 99.0, 9.0, 9.0, "9", dt.datetime(2026, 3, 2, 0, 15), dt.datetime(2026, 3, 2, 0, 10), "S"),
    ], "observation_id string, location_code string, temperature_c double, humidity_pct double, wind_speed_ms double, "
       "precipitation_mm double, weather_code string, recorded_at timestamp, loaded_at timestamp, source_system string")
    (f,) = weather.weather_facts(readings).collect()
    assert (f["temperature_c"], f["humidity_pct"], f["weather_code"]) == (None, 60.0, None)
    again = weather.weather_facts(readings.unionByName(readings))
    assert sorted(map(tuple, again.collect())) == [tuple(f)]


def test_kpi_window_and_missing_metrics(spark):
    facts = spark.createDataFrame([
        ("METRO_CENTRAL", dt.datetime(2026, 3, 23, 1), 1.0, 0.5), ("METRO_CENTRAL", dt.datetime(2026, 3, 23, 2), 2.0, None),
        ("METRO_CENTRAL", dt.datetime(2026, 3, 22, 23), 5.0, 1.0), ("AIRPORT_EAST", dt.datetime(2026, 3, 24, 1), 7.0, 1.0),
    ], "location_code string, hour_ts timestamp, temperature_c double, precipitation_mm double")
    facts = facts.withColumn("temperature_c", F.col("temperature_c").cast("decimal(5,2)")).withColumn(
        "precipitation_mm", F.col("precipitation_mm").cast("decimal(6,2)")).withColumn("wind_speed_ms", F.lit(None).cast("decimal(6,2)")).withColumn(
        "humidity_pct", F.lit(None).cast("decimal(5,2)"))
    got = {(r["kpi_date"], r["metric_name"]): float(r["metric_value"]) for r in weather.weather_kpi_daily(facts, AS_OF).collect()}
    assert got == {(dt.date(2026, 3, 23), "avg_temp_day"): 1.5, (dt.date(2026, 3, 23), "total_precip_day"): 0.5}


def test_payloads_beyond_the_lateness_horizon_are_dropped(spark):
    obs = spark.createDataFrame([
        ("a", dt.datetime(2026, 3, 10, 0, 0), dt.datetime(2026, 3, 10, 0, 5)),
        ("b", dt.datetime(2026, 3, 7, 23, 0), dt.datetime(2026, 3, 10, 1, 0)),   # 2 days + 1 h before: late
        ("c", dt.datetime(2026, 3, 8, 0, 0), dt.datetime(2026, 3, 10, 2, 0)),    # exactly 2 days: kept
        ("d", dt.datetime(2026, 3, 1, 0, 0), dt.datetime(2026, 3, 10, 0, 5)),    # same receipt time as a: kept
    ], "payload_id string, recorded_at timestamp, received_at timestamp")
    assert sorted(r["payload_id"] for r in weather.drop_late(obs).collect()) == ["a", "c", "d"]
    earlier = spark.createDataFrame([(dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 20))], "received_at timestamp, latest timestamp")
    assert weather.drop_late(obs, earlier).count() == 0


def test_lateness_does_not_depend_on_how_batches_are_cut(spark):
    # b and c arrive together with a newer one, and d after all of them
    rows = [("a", "2026-03-07 00:00", "2026-03-10 00:00"), ("b", "2026-03-07 01:00", "2026-03-10 01:00"),
            ("c", "2026-03-12 00:00", "2026-03-10 01:00"), ("d", "2026-03-08 00:00", "2026-03-10 01:00"),
            ("e", "2026-03-09 00:00", "2026-03-10 02:00"), ("f", "2026-03-10 00:00", "2026-03-11 00:00")]
    obs = spark.createDataFrame(rows, "payload_id string, recorded_at string, received_at string")
    obs = obs.withColumns({c: F.to_timestamp(c) for c in ("recorded_at", "received_at")})
    names = lambda df: {r["payload_id"] for r in df.collect()}
    assert names(weather.drop_late(obs)) == {"a", "b", "c", "d", "f"}
    for cut in "abcdef":
        first, rest = obs.where(F.col("payload_id") <= cut), obs.where(F.col("payload_id") > cut)
        seen = weather.receipts(first)
        assert names(weather.drop_late(first)) | names(weather.drop_late(rest, seen)) == {"a", "b", "c", "d", "f"}
        assert names(weather.drop_late(first, seen)) == names(weather.drop_late(first))  # a batch repeated after a stop
