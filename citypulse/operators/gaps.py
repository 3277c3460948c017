"""Missing data and missing service: periods in which something due did not come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.dimensions import UNKNOWN_ROUTE


def feed_gaps(times: DataFrame) -> DataFrame:
    """Gaps of feeds that deliver at a steady pace.

    ``times`` has a row for each delivery: ``feed``, ``at`` and ``every``, the seconds in
    which one is due. Time is cut into slots of that length, and a gap is a run of
    empty slots between two filled ones. Slots are made distinct before they are put
    in order, so the window sees a row for each slot, however much was delivered.
    """
    number = F.floor(F.unix_seconds("at") / F.col("every"))
    slots = times.select("feed", "every", number.alias("slot")).distinct()
    before = F.lag("slot").over(Window.partitionBy("feed").orderBy("slot"))
    start = lambda slot: F.timestamp_seconds(F.col(slot) * F.col("every"))
    return slots.withColumn("empty", before + 1).where("slot > empty").select(
        "feed", start("empty").alias("gap_start"), start("slot").alias("gap_end"), (F.col("slot") - F.col("empty")).alias("missed_slots")
    )


def service_gaps(usage: DataFrame, dim_route: DataFrame, start: str, end: str, weeks: int = 3) -> DataFrame:
    """Hours from ``start`` up to ``end`` in which a known route shows no vehicle though
    it did at the same hour in each of the ``weeks`` before. Hours without any usage
    give no gap, as the feed was down. ``usage`` has to cover the weeks before."""
    ran = usage.groupBy("hour_ts", "route_id").agg(F.count(F.lit(1)).alias("trips"))
    later = F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    expected = (
        ran.select("route_id", "trips", "hour_ts", later.alias("week"))
        .withColumn("hour_ts", F.col("hour_ts") + F.make_dt_interval(days=F.col("week") * 7))
        .where((F.col("hour_ts") >= F.lit(start).cast("timestamp")) & (F.col("hour_ts") < F.lit(end).cast("timestamp")))
        .groupBy("hour_ts", "route_id")
        .agg(F.count(F.lit(1)).alias("weeks"), F.avg("trips").alias("expected_trips"))
        .where(F.col("weeks") == weeks)
    )
    known = dim_route.where(F.col("route_id") != UNKNOWN_ROUTE).select("route_id")
    return (
        expected.join(known, "route_id", "left_semi")
        .join(ran, ["hour_ts", "route_id"], "left_anti")
        .join(ran.select("hour_ts"), "hour_ts", "left_semi")
        .select("hour_ts", "route_id", "expected_trips")
    )
