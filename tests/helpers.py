"""Small hand-made tables for the edge-case tests. Every row here is made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

PING_SCHEMA = (
    "id bigint, vehicle_id string, trip_id string, route_id string, latitude decimal(9,6), "
    "longitude decimal(9,6), bearing decimal(5,2), speed decimal(5,2), delay_seconds int, "
    "timestamp bigint, recorded_at timestamp, raw_data string"
)
ROUTE_SCHEMA = (
    "row_id string, loaded_at timestamp, route_id string, agency_id string, route_short_name string, "
    "route_long_name string, route_type string, route_color string"
)
STOP_SCHEMA = (
    "row_id string, loaded_at timestamp, stop_id string, stop_name string, stop_lat string, stop_lon string, "
    "zone_id string, location_type string, parent_station string"
)

LOAD1 = dt.datetime(2026, 2, 27, 2, 0)
LOAD2 = dt.datetime(2026, 3, 16, 2, 0)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def ping(pid, vehicle, route, at, lat="47.500000", lon="19.050000", delay=10, speed="5.00", bearing="90.00"):
    return (pid, vehicle, f"T{pid}", route, None if lat is None else Decimal(lat),
            None if lon is None else Decimal(lon), None if bearing is None else Decimal(bearing),
            None if speed is None else Decimal(speed), delay, 1772421578, ts(at), "{}")


def pings(spark, rows):
    return spark.createDataFrame(rows, PING_SCHEMA)


def routes(spark, rows=None):
    rows = rows or [
        ("r1", LOAD1, "1", "A1", "1", "First Line", "3", "FF0000"),
        ("r2", LOAD1, "2", "A1", "2", None, "0", "00FF00"),
    ]
    return spark.createDataFrame(rows, ROUTE_SCHEMA)


def stops(spark, rows=None):
    rows = rows or [
        ("s1", LOAD1, "S1", "Central", "47.5000000", "19.0500000", "Z1", "0", ""),
        ("s2", LOAD1, "S2", "North", "47.6000000", "19.1000000", "Z1", "", ""),
    ]
    return spark.createDataFrame(rows, STOP_SCHEMA)
