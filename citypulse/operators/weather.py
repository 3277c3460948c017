"""Weather: payloads to observations, hourly facts, daily KPIs, dashboards
and the usage-weather pairing.

Weather volumes are one row per station-hour, so after the first grouping
every input is small; the usage side is always aggregated to the hour or
day before it meets the weather rows, so joins never multiply usage rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions import hour_of, hour_start, round_half_up, utc_date
from citypulse.operators.rollups import overall
from citypulse.sources.payloads import WEATHER_SCHEMA, is_json_object, parse_minute_utc

CITY_STATION = "METRO_CENTRAL"
MEASURES = ["temperature_c", "humidity_pct", "wind_speed_ms", "precipitation_mm"]
FACT_COLUMNS = ["location_code", "hour_ts", *MEASURES, "weather_code"]
OBSERVATION_COLUMNS = [
    "location_code", "recorded_at", *MEASURES, "weather_code", "source_system", "payload_id",
]
# Outlook used when an hour of day has no recent observation.
OUTLOOK_DEFAULTS = {"temperature_c": 10.0, "humidity_pct": 70.0, "wind_speed_ms": 5.0, "precipitation_mm": 0.0}


def quarantine_unparseable(payloads: DataFrame, source_table: str) -> DataFrame:
    """Payload rows whose text is not one JSON object."""
    return payloads.where(~is_json_object(F.col("payload"))).select(
        F.lit(source_table).alias("source_table"), "id", F.lit("unparseable").alias("reason"), "payload"
    )


def latest_payloads(payloads: DataFrame, as_of, limit: int = 200, days: int = 2) -> DataFrame:
    """The ``limit`` newest payloads received strictly after as_of - days
    (no upper bound), ties to the smaller id: one capped parse batch."""
    bound = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
    return (
        payloads.where(F.col("received_at") > bound)
        .orderBy(F.col("received_at").desc(), F.col("id").asc())
        .limit(limit)
        .select("id", "received_at", "payload")
    )


def parse_observations(payloads: DataFrame, as_of, location_code: str = CITY_STATION) -> DataFrame:
    """One observation per valid payload (before the merge on location and time).

    Time: current_weather.time, else hourly.time[0], else as_of. Hourly
    values are read at the entry of the observation's hour (index 0 when
    absent); temperature and wind prefer current_weather when present and
    non-null. Zero is a value. Measures are rounded half away from zero to 2
    places; the code is kept as text.
    """
    w = F.from_json(F.col("payload"), WEATHER_SCHEMA)
    p = payloads.where(is_json_object(F.col("payload"))).select(
        "id", "received_at", "source", w.alias("w")
    )
    cur, hourly = F.col("w.current_weather"), F.col("w.hourly")
    recorded = F.coalesce(
        parse_minute_utc(cur["time"]),
        parse_minute_utc(F.get(hourly["time"], 0)),
        F.lit(as_of).cast("timestamp"),
    )
    p = p.withColumn("recorded_at", recorded)
    pos = F.array_position(
        F.transform(hourly["time"], lambda t: parse_minute_utc(t)), F.date_trunc("hour", F.col("recorded_at"))
    )
    idx = F.when(F.coalesce(pos, F.lit(0)) > 0, pos - 1).otherwise(F.lit(0)).cast("int")

    def at(arr):
        # the element of the observation's hour
        return F.get(arr, idx)

    return p.select(
        F.lit(location_code).alias("location_code"),
        "recorded_at",
        round_half_up(F.coalesce(cur["temperature"], at(hourly["temperature_2m"])), 2, 5).alias("temperature_c"),
        round_half_up(at(hourly["relative_humidity_2m"]), 2, 5).alias("humidity_pct"),
        round_half_up(F.coalesce(cur["windspeed"], at(hourly["wind_speed_10m"])), 2, 6).alias("wind_speed_ms"),
        round_half_up(at(hourly["precipitation"]), 2, 6).alias("precipitation_mm"),
        cur["weathercode"].alias("weather_code"),
        F.col("source").alias("source_system"),
        F.col("id").alias("payload_id"),
        "received_at",
    )


def merge_observations(observations: DataFrame) -> DataFrame:
    """One observation per (location_code, recorded_at): the latest received
    payload wins, ties the greatest payload id. ``received_at`` is kept so
    later merges can compare against stored observations."""
    cols = [c for c in OBSERVATION_COLUMNS if c not in ("location_code", "recorded_at")] + ["received_at"]
    return (
        observations.groupBy("location_code", "recorded_at")
        .agg(F.max_by(F.struct(*cols), F.struct("received_at", "payload_id")).alias("o"))
        .select("location_code", "recorded_at", "o.*")
    )


def weather_facts(readings: DataFrame) -> DataFrame:
    """One fact per (location_code, hour_ts): the reading with the latest
    recorded_at in the hour, then the latest loaded_at, then the greatest
    observation_id; its measures and code taken whole, NULLs included."""
    r = readings.withColumn("hour_ts", hour_start("recorded_at"))
    order = F.struct("recorded_at", "loaded_at", "observation_id")
    return (
        r.groupBy("location_code", "hour_ts")
        .agg(F.max_by(F.struct(*MEASURES, "weather_code"), order).alias("f"))
        .select("location_code", "hour_ts", "f.*")
    )


def hourly_facts_from_observations(observations: DataFrame) -> DataFrame:
    """Facts of parsed observations: per hour the latest recorded_at wins
    (ties: latest received, then greatest payload id)."""
    o = observations.withColumn("hour_ts", hour_start("recorded_at"))
    order = F.struct("recorded_at", "received_at", "payload_id") if "received_at" in o.columns else F.struct(
        "recorded_at", "payload_id"
    )
    return (
        o.groupBy("location_code", "hour_ts")
        .agg(F.max_by(F.struct(*MEASURES, "weather_code"), order).alias("f"))
        .select("location_code", "hour_ts", "f.*")
    )


def weather_kpi_daily(facts: DataFrame, as_of, days_back: int = 7, location_code: str = CITY_STATION, computed_at=None) -> DataFrame:
    """Daily city KPIs for dates on or after as_of's date - days_back: mean
    temperature, total precipitation, mean wind over non-NULL hourly values,
    rounded half away from zero to 4 places; a metric without values gives
    no row."""
    start = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), days_back)
    f = facts.where((F.col("location_code") == location_code) & (utc_date("hour_ts") >= start))

    def exact_mean(c):
        # decimal sum over count: no intermediate rounding
        return F.sum(c) / F.count(c)

    daily = f.groupBy(utc_date("hour_ts").alias("kpi_date")).agg(
        round_half_up(exact_mean("temperature_c"), 4, 18, 20).alias("avg_temp_day"),
        round_half_up(F.sum("precipitation_mm"), 4, 18, 20).alias("total_precip_day"),
        round_half_up(exact_mean("wind_speed_ms"), 4, 18, 20).alias("wind_speed_avg_day"),
    )
    computed = F.current_timestamp() if computed_at is None else F.lit(computed_at).cast("timestamp")
    long = daily.unpivot(
        ["kpi_date"], ["avg_temp_day", "total_precip_day", "wind_speed_avg_day"], "metric_name", "metric_value"
    ).where(F.col("metric_value").isNotNull())
    return long.select(
        "kpi_date",
        F.lit(None).cast("string").alias("route_id"),
        F.lit(None).cast("string").alias("stop_id"),
        "metric_name",
        "metric_value",
        computed.alias("computed_at"),
    )


# --- dashboards -----------------------------------------------------------------

def current_weather(facts: DataFrame) -> DataFrame:
    """Per station: the latest fact's temperature, humidity and wind."""
    return facts.groupBy("location_code").agg(
        F.max_by(F.struct("hour_ts", "temperature_c", "humidity_pct", "wind_speed_ms"), F.col("hour_ts")).alias("f")
    ).select("location_code", "f.*")


def weather_trend(facts: DataFrame) -> DataFrame:
    """Per station and UTC date: facts, mean temperature and humidity."""
    return facts.groupBy("location_code", utc_date("hour_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"),
        (F.sum("temperature_c").cast("double") / F.count("temperature_c")).alias("temperature_c"),
        (F.sum("humidity_pct").cast("double") / F.count("humidity_pct")).alias("humidity_pct"),
    )


def weather_distribution(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Hours and share of hours per station and weather code, labelled."""
    per_code = facts.groupBy("location_code", "weather_code").agg(F.count(F.lit(1)).alias("hours"))
    share = F.col("hours") / F.sum("hours").over(Window.partitionBy("location_code"))
    return per_code.join(F.broadcast(labels.select("weather_code", "description")), "weather_code", "left").select(
        "location_code", "weather_code", "description", "hours", share.alias("share")
    )


def wind_by_hour(facts: DataFrame) -> DataFrame:
    """Per station and hour of day: facts with wind and their mean wind."""
    return facts.groupBy("location_code", hour_of("hour_ts").alias("hour")).agg(
        F.count("wind_speed_ms").alias("hours"),
        (F.sum("wind_speed_ms").cast("double") / F.count("wind_speed_ms")).alias("wind_speed_ms"),
    )


def humidity_vs_temperature(facts: DataFrame) -> DataFrame:
    """One point per station-hour with both temperature and humidity."""
    return facts.where(F.col("temperature_c").isNotNull() & F.col("humidity_pct").isNotNull()).select(
        "location_code", "hour_ts", "temperature_c", "humidity_pct"
    )


def weather_hour_profile(facts: DataFrame, target_date, location_code: str = CITY_STATION) -> DataFrame:
    """Trailing 7-day mean of each measure per hour of day, always 24 rows;
    hours without values take the outlook defaults."""
    target = F.lit(target_date).cast("date")
    start = F.to_timestamp(F.date_sub(target, 7))
    f = facts.where(
        (F.col("location_code") == location_code)
        & (F.col("hour_ts") >= start)
        & (F.col("hour_ts") < F.to_timestamp(target))
    )
    means = f.groupBy(hour_of("hour_ts").alias("hour")).agg(
        *[(F.sum(m).cast("double") / F.count(m)).alias(m) for m in MEASURES]
    )
    hours = f.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(means, "hour", "left").select(
        "hour", *[F.coalesce(F.col(m), F.lit(OUTLOOK_DEFAULTS[m])).alias(m) for m in MEASURES]
    )


# --- usage beside weather -----------------------------------------------------------

def city_hours(facts: DataFrame, location_code: str = CITY_STATION) -> DataFrame:
    return facts.where(F.col("location_code") == location_code).select("hour_ts", *MEASURES, "weather_code")


def usage_per_hour(summary: DataFrame) -> DataFrame:
    return overall(summary, "hour").select(F.col("period_start").alias("hour_ts"), "events", "vehicles")


def usage_vs_temperature(summary: DataFrame, facts: DataFrame) -> DataFrame:
    """Per hour with usage and a city temperature: vehicles, events, temperature."""
    w = city_hours(facts).where(F.col("temperature_c").isNotNull()).select("hour_ts", "temperature_c")
    return usage_per_hour(summary).join(w, "hour_ts").select("hour_ts", "vehicles", "events", "temperature_c")


def weather_impact_by_route(performance: DataFrame, facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean hourly trips and vehicles per route under each weather condition."""
    cond = city_hours(facts).join(F.broadcast(labels.select("weather_code", "description")), "weather_code", "left").select(
        "hour_ts", F.col("description").alias("condition")
    )
    return performance.join(cond, "hour_ts").groupBy("route_id", "condition").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("total_trips").alias("avg_trips"),
        F.avg("unique_vehicles").alias("avg_vehicles"),
    )


def rain_impact(summary: DataFrame, facts: DataFrame) -> DataFrame:
    """Mean usage rows and distinct vehicles per hour, wet (precipitation
    above 0) against dry hours."""
    w = city_hours(facts).where(F.col("precipitation_mm").isNotNull()).select(
        "hour_ts", F.when(F.col("precipitation_mm") > 0, "wet").otherwise("dry").alias("condition")
    )
    return usage_per_hour(summary).join(w, "hour_ts").groupBy("condition").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("events").alias("avg_events"),
        F.avg("vehicles").alias("avg_vehicles"),
    )


def weather_per_period(facts: DataFrame, grain: str) -> DataFrame:
    """City weather per hour or day: means of the non-NULL hourly values and
    the precipitation total."""
    period = F.col("hour_ts") if grain == "hour" else F.to_timestamp(utc_date("hour_ts"))
    return city_hours(facts).groupBy(period.alias("period_start")).agg(
        *[(F.sum(m).cast("double") / F.count(m)).alias(m) for m in MEASURES[:3]],
        F.sum("precipitation_mm").cast("double").alias("precipitation_mm"),
    )


def usage_weather_aligned(summary: DataFrame, facts: DataFrame) -> DataFrame:
    """Usage and city weather side by side per hour and per day. Both sides
    are aggregated to the period before the join."""
    parts = [
        overall(summary, grain).join(weather_per_period(facts, grain), "period_start").select(
            "grain", "period_start", "events", "vehicles", *MEASURES
        )
        for grain in ("hour", "day")
    ]
    return parts[0].unionByName(parts[1])


def receipts(observations: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """For every moment at which payloads were received, the latest observation time
    among them (``received_at``, ``latest``); ``earlier`` holds those of other batches."""
    rows = observations.select("received_at", F.col("recorded_at").alias("latest"))
    if earlier is not None:
        rows = rows.unionByName(earlier)
    return rows.groupBy("received_at").agg(F.max("latest").alias("latest"))


def drop_late(observations: DataFrame, earlier: DataFrame | None = None, horizon_days: int = 2) -> DataFrame:
    """Observations whose time is not more than ``horizon_days`` before the
    latest observation time among payloads received strictly earlier.

    ``earlier`` has the :func:`receipts` of earlier batches. As they keep the moment
    of receipt, payloads received together are judged alike in whichever batches
    they come, and a repeated batch is judged as before.

    The running maximum is taken in two levels so no window holds more than
    one receipt day: a prefix maximum over the (small) per-day table, and a
    strictly-earlier maximum within each day.
    """
    times = receipts(observations, earlier).withColumn("day", F.to_date("received_at"))
    days = times.groupBy("day").agg(F.max("latest").alias("day_latest")).select(
        "day", F.max("day_latest").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("days_before")
    )
    within = Window.partitionBy("day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    before = times.withColumn("day_before", F.max("latest").over(within)).join(days, "day")
    bound = F.greatest("days_before", "day_before") - F.make_dt_interval(days=F.lit(horizon_days))
    bounds = before.select("received_at", bound.alias("oldest")).where(F.col("oldest").isNotNull())
    kept = observations.join(bounds, "received_at", "left").where(F.col("oldest").isNull() | (F.col("recorded_at") >= F.col("oldest")))
    return kept.select(*observations.columns)
