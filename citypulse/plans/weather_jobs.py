"""Weather jobs over a folder of landed tables: payload ingest, hourly facts,
daily KPIs, the hourly chain, weather dashboards and usage beside weather.
Each public function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions import convert_speed
from citypulse.operators import correlation, dimensions, performance, regression, rollups, weather
from citypulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_TARGET_DATE
from citypulse.plans.kept import hourly_performance, usage_summary
from citypulse.plans.store import Store
from citypulse.session import new_run_dir, use_utc
from citypulse.sources.payloads import weather_payload_stage
from citypulse.sources.tables import read_table

WEATHER_PARTITIONS = {
    "weather_staging": "date",
    "weather_observations": "date",
    "fact_weather_conditions": "date",
    "kpi_daily": "kpi_date",
}


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather facts of the landed readings (latest reading wins)."""
    use_utc(spark)
    return weather.weather_facts(read_table(spark, data_dir, "weather_readings"))


def merge_observations_into(store: Store, observations: DataFrame) -> DataFrame:
    """Merge parsed observations into the raw weather table keyed on
    (location_code, recorded_at): per key the latest received payload wins,
    across runs too. Returns the merged rows of the touched keys."""
    obs = observations.withColumn("date", F.to_date("recorded_at"))
    stored = store.touched("weather_observations", obs)
    both = obs if stored is None else stored.unionByName(obs)
    merged = weather.merge_observations(both).withColumn("date", F.to_date("recorded_at"))
    return store.overwrite("weather_observations", merged)


def weather_payload_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Observations of every landed weather payload, merged into the raw
    weather table; unreadable payloads go to the quarantine table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "weather-ingest"), WEATHER_PARTITIONS)
    payloads = read_table(spark, data_dir, "weather_payloads")
    store.insert_new("quarantine", weather.quarantine_unparseable(payloads, "weather_payloads"), ["source_table", "id", "reason"])
    merge_observations_into(store, weather.parse_observations(payloads, as_of))
    return store.read("weather_observations").select(*weather.OBSERVATION_COLUMNS)


def weather_file_load(store: Store, folder: str, inventory: DataFrame) -> DataFrame:
    """Stage the listed response files that are not staged yet; returns the
    staging table."""
    rows = weather_payload_stage(store.spark, folder, inventory).withColumn("date", F.to_date("received_at"))
    store.insert_new("weather_staging", rows, ["id"])
    return store.read("weather_staging").select("id", "received_at", "source", "payload")


def latest_weather_payloads(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, limit: int = 200) -> DataFrame:
    use_utc(spark)
    return weather.latest_payloads(read_table(spark, data_dir, "weather_payloads"), as_of, limit)


def weather_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather facts of the readings, upserted on station and hour."""
    store = Store(spark, new_run_dir(spark, "weather-facts"), WEATHER_PARTITIONS)
    rows = facts(spark, data_dir).withColumn("date", F.to_date("hour_ts"))
    store.merge("fact_weather_conditions", rows, ["location_code", "hour_ts"])
    return store.read("fact_weather_conditions").select(*weather.FACT_COLUMNS)


def refresh_weather_kpis(store: Store, fact_rows: DataFrame, as_of: str, days_back: int = 7) -> DataFrame:
    """Replace the weather KPI rows (NULL route and stop) of the window's
    dates; route KPI rows and older dates stay."""
    rows = weather.weather_kpi_daily(fact_rows, as_of, days_back).checkpoint(eager=True)
    start = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), days_back)
    store.replace("kpi_daily", rows, (F.col("kpi_date") >= start) & F.col("route_id").isNull() & F.col("stop_id").isNull())
    return rows


def weather_kpi_daily(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days_back: int = 7) -> DataFrame:
    """Refresh the daily city weather KPIs of the recent window."""
    store = Store(spark, new_run_dir(spark, "weather-kpi"), WEATHER_PARTITIONS)
    refresh_weather_kpis(store, facts(spark, data_dir), as_of, days_back)
    return store.read("kpi_daily").where(F.col("route_id").isNull()).select(*performance.KPI_COLUMNS)


def run_weather_chain(store: Store, payloads: DataFrame, as_of: str) -> None:
    """Payloads to staged rows, observations, calendar hours, hourly facts of
    the touched hours and the daily KPI window. Safe to repeat."""
    staged = payloads.select("id", "received_at", "source", "payload").withColumn("date", F.to_date("received_at"))
    store.insert_new("weather_staging", staged, ["id"])
    store.insert_new("quarantine", weather.quarantine_unparseable(payloads, "weather_payloads"), ["source_table", "id", "reason"])
    merged = merge_observations_into(store, weather.parse_observations(payloads, as_of))
    store.insert_new("dim_time", dimensions.dim_time(merged, as_of, time_col="recorded_at"), ["time_key"])
    # rebuild the facts of touched hours from all stored observations of those hours
    hours = merged.select(F.date_trunc("hour", "recorded_at").alias("hour_ts")).distinct()
    hours = hours.withColumn("date", F.to_date("hour_ts"))
    obs = store.touched("weather_observations", hours)
    if obs is None:  # nothing readable has arrived yet
        return
    obs = obs.withColumn("hour_ts", F.date_trunc("hour", "recorded_at")).join(F.broadcast(hours), ["hour_ts", "date"], "left_semi")
    new_facts = weather.hourly_facts_from_observations(obs.drop("hour_ts")).withColumn("date", F.to_date("hour_ts"))
    store.merge("fact_weather_conditions", new_facts, ["location_code", "hour_ts"])
    refresh_weather_kpis(store, store.read("fact_weather_conditions"), as_of)


def weather_hourly_chain(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The hourly weather job over all landed payloads; returns the facts."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "weather-chain"), WEATHER_PARTITIONS)
    run_weather_chain(store, read_table(spark, data_dir, "weather_payloads"), as_of)
    return store.read("fact_weather_conditions").select("hour_ts", *weather.MEASURES, "weather_code")


def wind_speed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured wind speed read as km/h and given in m/s, and the reverse:
    sources differ in the unit they send."""
    wind = F.col("wind_speed_ms")
    return read_table(spark, data_dir, "weather_readings").where(wind.isNotNull()).select(
        "observation_id",
        convert_speed(wind, "km/h", "m/s", precision=6).alias("speed_ms"),
        convert_speed(wind, "m/s", "km/h").alias("speed_kmh"),
    )


# --- dashboards --------------------------------------------------------------------

def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.current_weather(facts(spark, data_dir))


def weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_trend(facts(spark, data_dir))


def weather_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_distribution(facts(spark, data_dir), read_table(spark, data_dir, "weather_codes"))


def wind_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.wind_by_hour(facts(spark, data_dir))


def humidity_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.humidity_vs_temperature(facts(spark, data_dir))


def weather_hour_profile(spark: SparkSession, data_dir: str, target_date: str = DEFAULT_TARGET_DATE) -> DataFrame:
    return weather.weather_hour_profile(facts(spark, data_dir), target_date)


# --- usage beside weather ------------------------------------------------------------

def usage_vs_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.usage_vs_temperature(usage_summary(spark, data_dir), facts(spark, data_dir))


def weather_impact_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_impact_by_route(
        hourly_performance(spark, data_dir), facts(spark, data_dir), read_table(spark, data_dir, "weather_codes")
    )


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.rain_impact(usage_summary(spark, data_dir), facts(spark, data_dir))


def usage_weather_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.usage_weather_aligned(usage_summary(spark, data_dir), facts(spark, data_dir))


def weather_usage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations written with their computation time to the correlation table."""
    use_utc(spark)
    store = Store(spark, new_run_dir(spark, "correlation"))
    summary = usage_summary(spark, data_dir)
    f = facts(spark, data_dir)
    result = correlation.weather_usage_correlation(
        rollups.hourly_performance(summary),
        rollups.daily_performance(summary),
        weather.weather_per_period(f, "hour"),
        weather.weather_per_period(f, "day"),
    )
    store.append("correlation_results", result.withColumn("computed_at", F.current_timestamp()))
    return store.read("correlation_results").drop("computed_at")


def weather_usage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a route's hourly trips change with each weather measure while the
    others stay the same."""
    return regression.weather_usage_regression(hourly_performance(spark, data_dir), facts(spark, data_dir))
