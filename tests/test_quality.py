"""Quality rules and the per-rule report."""

import json


import helpers as h
from citypulse.operators import quality
from citypulse.plans.quality_jobs import report_rows


def test_range_rules_in_order_and_nulls_pass(spark):
    pings = h.pings(spark, [
        h.ping(1, "V1", "NVT_1", "2026-03-02 10:00:00", lat="0.000000", lon="0.000000", bearing="361.00"),
        h.ping(2, "V1", "NVT_1", "2026-03-02 10:00:00", lat="48.000000", lon="18.500000", bearing="360.00"),
        h.ping(3, None, "NVT_1", "2026-03-02 10:00:00", lat=None, lon=None, bearing=None),
    ])
    got = {r["ping_id"]: r["failed_rules"] for r in quality.check_vehicle_ranges(pings).collect()}
    assert got == {1: ["latitude_range", "longitude_range", "bearing_range"]}


def test_report_counts_and_bounded_samples(spark):
    rows = [h.ping(i, None if i % 2 else f"V{i}", "NVT_1", "2026-03-02 10:00:00", lat="0.000000" if i < 8 else "47.500000")
            for i in range(20)]
    readings = spark.createDataFrame([("o1", 20.0, 50.0, 3.0, "1")],
                                     "observation_id string, temperature_c double, humidity_pct double, "
                                     "wind_speed_ms double, weather_code string")
    rep = {(r["table_name"], r["rule_name"]): r for r in report_rows(h.pings(spark, rows), readings, "2026-03-30 00:00:00").collect()}
    lat = rep[("vehicle_pings", "latitude_range")]
    assert (lat["passed_count"], lat["failed_count"]) == (12, 8)
    sample = json.loads(lat["sample_rows"])
    assert 1 <= len(sample) <= 5 and set(sample) <= {str(i) for i in range(8)}
    assert rep[("vehicle_pings", "vehicle_id_not_null")]["failed_count"] == 10
    assert rep[("vehicle_pings", "bearing_range")]["sample_rows"] is None
    assert rep[("weather_readings", "weather_code_not_null")]["failed_count"] == 0
    assert len(rep) == 8 and all(r["checked_at"] is not None for r in rep.values())
