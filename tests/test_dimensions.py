"""Dimensions: stable keys, reload rules, calendar numbering."""

import datetime as dt

from pyspark.sql import functions as F

import helpers as h
from citypulse.operators import dimensions


def test_route_reload_updates_name_and_type_only(spark):
    first = dimensions.dim_route(h.routes(spark))
    reload = h.routes(spark, [
        ("r3", h.LOAD2, "1", "A9", "1", "Renamed Line", "11", "FF0000"),
        ("r4", h.LOAD2, "5", "A1", "5", "", "3", "000000"),
    ])
    second = {r["route_id"]: r for r in dimensions.dim_route(reload, first).collect()}
    keys = {r["route_id"]: r["route_key"] for r in first.collect()}
    assert second["1"]["route_name"] == "Renamed Line" and second["1"]["route_type"] == "11"
    assert second["1"]["agency_id"] == "A1" and second["1"]["valid_from"] == dt.date(2026, 2, 27)
    assert second["1"]["route_key"] == keys["1"] and second["2"]["route_key"] == keys["2"]
    assert second["2"]["route_name"] == "2"             # long name NULL: the short name
    assert second["5"]["route_name"] == ""              # '' stays ''
    assert second["5"]["route_key"] > max(keys.values())
    assert second["UNKNOWN"]["route_key"] == 0


def test_reloading_the_same_load_changes_nothing(spark):
    first = dimensions.dim_route(h.routes(spark))
    again = dimensions.dim_route(h.routes(spark), first)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_stop_dimension_keeps_boarding_stops(spark):
    rows = [
        ("a", h.LOAD1, "S1", "One", "47.1234565", "19.0000000", "Z", None, ""),
        ("b", h.LOAD1, "S2", "Two", "", "19.0000000", "Z", "", ""),
        ("c", h.LOAD1, "S3", "Three", "47.0", "19.0", "Z", "0", ""),
        ("d", h.LOAD1, "S4", "Station", "47.0", "19.0", "Z", "1", ""),
        ("e", h.LOAD1, None, "Nameless", "47.0", "19.0", "Z", "0", ""),
    ]
    got = {r["stop_id"]: r for r in dimensions.dim_stop(h.stops(spark, rows)).collect()}
    assert sorted(got) == ["S1", "S2", "S3"]
    assert str(got["S1"]["latitude"]) == "47.123457"    # half away from zero
    assert got["S2"]["latitude"] is None


def test_calendar_numbering(spark):
    hours = spark.createDataFrame([("2024-01-07 10:30:00",), ("2024-12-30 05:00:00",)], "ts string").select(
        F.to_timestamp("ts").alias("ts"))
    got = {r["date"]: r for r in dimensions.calendar_rows(hours).collect()}
    sunday = got[dt.date(2024, 1, 7)]
    assert sunday["day_of_week"] == 0 and sunday["is_weekend"] and sunday["hour"] == 10
    assert got[dt.date(2024, 12, 30)]["week"] == 1 and got[dt.date(2024, 12, 30)]["year"] == 2024
    assert sunday["time_key"] == int(dt.datetime(2024, 1, 7, 10, tzinfo=dt.timezone.utc).timestamp()) // 3600


def test_spine_has_217_hours(spark):
    spine = dimensions.dim_time(None, "2026-03-30 00:00:00", spark=spark)
    assert spine.count() == 217
    assert spine.agg(F.min("ts"), F.max("ts")).first()[0] == dt.datetime(2026, 3, 23, 0, 0)
