"""Feed and service gaps on rows made up here."""

from pyspark.sql import functions as F

import helpers as h
from citypulse.operators import gaps


def test_feed_gaps_lie_between_filled_slots_only(spark):
    rows = [("f", "2026-03-02 00:09:59", 600), ("f", "2026-03-02 00:10:00", 600), ("f", "2026-03-02 00:45:00", 600),
            ("f", "2026-03-02 00:45:00", 600), ("f", "2026-03-02 00:50:00", 600), ("g", "2026-03-02 05:59:00", 3600)]
    found = gaps.feed_gaps(spark.createDataFrame(rows, "feed string, at string, every int").withColumn("at", F.to_timestamp("at")))
    assert [tuple(r) for r in found.collect()] == [("f", h.ts("2026-03-02 00:20:00"), h.ts("2026-03-02 00:40:00"), 2)]


def test_service_gaps_need_all_weeks_before_and_a_working_feed(spark):
    before = ["2026-03-02", "2026-03-09", "2026-03-16"]
    rows = [(f"{d} {t}:00", r) for d in before for r, t in (("1", "08"), ("1", "08"), ("1", "09"), ("2", "08"), ("X", "08"))]
    rows = [r for r in rows if r != ("2026-03-09 08:00", "2")] + [("2026-03-23 08:00", "UNKNOWN")]
    usage = spark.createDataFrame(rows, "hour_ts string, route_id string").withColumn("hour_ts", F.to_timestamp("hour_ts"))
    routes = spark.createDataFrame([("1",), ("2",), ("UNKNOWN",)], "route_id string")
    found = gaps.service_gaps(usage, routes, "2026-03-23", "2026-03-30")
    assert [tuple(r) for r in found.collect()] == [(h.ts("2026-03-23 08:00:00"), "1", 2.0)]
