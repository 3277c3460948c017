"""Trips on rows made up here."""

import pytest

import helpers as h
from citypulse.operators import trips


def test_trips_run_past_midnight_and_end_at_long_pauses(spark):
    times = ["2026-03-02 23:40:00", "2026-03-02 23:55:00", "2026-03-03 00:10:00", "2026-03-03 02:10:00", "2026-03-03 04:10:01"]
    rows = [h.ping(k, "v", "NVT_5", t, lat=f"47.{50 + k}0000") for k, t in enumerate(times)]
    rows += [h.ping(9, "v", None, "2026-03-03 00:11:00", lat="46.900000"), h.ping(10, "", "5", times[0]), h.ping(11, None, "5", times[0])]
    rows = [(*r[:2], "T", *r[3:]) for r in rows]
    found = sorted(trips.vehicle_trips(h.pings(spark, rows)).collect(), key=lambda r: r["first_ping_id"])
    assert [(r["first_ping_id"], r["route_id"], r["pings"], r["ended_at"]) for r in found] == [
        (0, "5", 4, h.ts(times[3])), (4, "5", 1, h.ts(times[4]))]
    # three hundredths of a degree of latitude in two and a half hours
    assert found[0]["distance_km"] == pytest.approx(3 * 1.11195, rel=1e-4)
    assert found[0]["speed_kmh"] == pytest.approx(found[0]["distance_km"] / 2.5)
    assert (found[1]["distance_km"], found[1]["speed_kmh"]) == (0, None)
