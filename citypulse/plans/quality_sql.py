"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from citypulse.plans.transit_sql import _DIMENSIONS

VEHICLE_RANGE_CHECK_SQL = """
SELECT ping_id, failed_rules FROM (
    SELECT id AS ping_id, list_filter([
        CASE WHEN latitude IS NOT NULL AND NOT latitude BETWEEN 47.0 AND 48.0 THEN 'latitude_range' END,
        CASE WHEN longitude IS NOT NULL AND NOT longitude BETWEEN 18.5 AND 19.5 THEN 'longitude_range' END,
        CASE WHEN bearing IS NOT NULL AND NOT bearing BETWEEN 0 AND 360 THEN 'bearing_range' END],
        lambda x: x IS NOT NULL) AS failed_rules
    FROM vehicle_pings)
WHERE len(failed_rules) > 0
"""

WEATHER_RANGE_CHECK_SQL = """
SELECT observation_id, failed_rules FROM (
    SELECT observation_id, list_filter([
        CASE WHEN temperature_c IS NOT NULL AND NOT temperature_c BETWEEN -50 AND 50 THEN 'temperature_range' END,
        CASE WHEN humidity_pct IS NOT NULL AND NOT humidity_pct BETWEEN 0 AND 100 THEN 'humidity_range' END,
        CASE WHEN wind_speed_ms IS NOT NULL AND NOT wind_speed_ms BETWEEN 0 AND 50 THEN 'wind_range' END],
        lambda x: x IS NOT NULL) AS failed_rules
    FROM weather_readings)
WHERE len(failed_rules) > 0
"""


def _dup(check: str, table: str, keys: str, where: str = "TRUE") -> str:
    return f"""
SELECT '{check}' AS check_name, '{table}' AS table_name,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys, coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS excess_rows
FROM (SELECT count(*) AS n FROM {table} WHERE {where} GROUP BY {keys})"""


DUPLICATE_KEY_CHECK_SQL = " UNION ALL ".join([
    _dup("vehicle_hour", "vehicle_pings", "vehicle_id, date_trunc('hour', recorded_at AT TIME ZONE 'UTC')",
         "vehicle_id IS NOT NULL"),
    _dup("observation", "weather_readings", "location_code, recorded_at"),
    _dup("route_load", "gtfs_routes", "loaded_at, route_id", "route_id IS NOT NULL"),
    _dup("stop_load", "gtfs_stops", "loaded_at, stop_id", "stop_id IS NOT NULL"),
    _dup("forecast", "forecast_history", "forecast_date, route_id, hour"),
    _dup("training", "demand_training", "service_date, route_id, hour"),
])

ORPHAN_KEY_CHECK_SQL = "WITH " + _DIMENSIONS + """,
rid AS (SELECT route_id FROM dim_route)
SELECT 'ping_route' AS check_name, replace(route_id, 'NVT_', '') AS value, count(*) AS rows FROM vehicle_pings
WHERE replace(route_id, 'NVT_', '') IS NOT NULL AND replace(route_id, 'NVT_', '') <> ''
  AND replace(route_id, 'NVT_', '') NOT IN (SELECT route_id FROM rid) GROUP BY 2
UNION ALL
SELECT 'forecast_route', route_id, count(*) FROM forecast_history
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM rid) GROUP BY 2
UNION ALL
SELECT 'training_route', route_id, count(*) FROM demand_training
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM rid) GROUP BY 2
UNION ALL
SELECT 'reading_code', weather_code, count(*) FROM weather_readings
WHERE weather_code IS NOT NULL AND weather_code NOT IN (SELECT weather_code FROM weather_codes) GROUP BY 2
UNION ALL
SELECT 'stop_parent', parent_station, count(*) FROM gtfs_stops
WHERE parent_station IS NOT NULL AND parent_station <> ''
  AND parent_station NOT IN (SELECT stop_id FROM gtfs_stops WHERE stop_id IS NOT NULL) GROUP BY 2
"""


def _rule(rule: str, table: str, source: str, ok: str) -> str:
    return f"""
SELECT '{rule}' AS rule_name, '{table}' AS table_name, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce({ok}, false)) AS failed FROM {source}"""


_CALENDAR = """(
    SELECT DISTINCT ts, hour(ts) AS hour, dayofweek(ts) AS day_of_week, weekofyear(ts) AS week, month(ts) AS month
    FROM (
        SELECT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS ts FROM vehicle_pings
        UNION ALL
        SELECT TIMESTAMP '2026-03-23 00:00:00' + to_hours(CAST(range AS BIGINT)) FROM range(217)
    ))"""

CALENDAR_CONSTRAINT_CHECK_SQL = " UNION ALL ".join([
    _rule("hour_range", "demand_training", "demand_training", "hour BETWEEN 0 AND 23"),
    _rule("weekday_range", "demand_training", "demand_training", "day_of_week BETWEEN 0 AND 6"),
    _rule("month_range", "demand_training", "demand_training", "month BETWEEN 1 AND 12"),
    _rule("weekend_flag", "demand_training", "demand_training", "is_weekend IN (0, 1)"),
    _rule("holiday_flag", "demand_training", "demand_training", "is_holiday IN (0, 1)"),
    _rule("weekday_matches_date", "demand_training", "demand_training", "day_of_week = dayofweek(service_date)"),
    _rule("forecast_hour_range", "forecast_history", "forecast_history", "hour BETWEEN 0 AND 23"),
    _rule("calendar_ranges", "time_dimension", _CALENDAR,
          "hour BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6 AND week BETWEEN 1 AND 53 AND month BETWEEN 1 AND 12"),
])

FRESHNESS_CHECK_SQL = """
SELECT 'future_time' AS check_name, 'vehicle_pings' AS subject,
       count(*) FILTER (WHERE recorded_at > TIMESTAMPTZ '2026-03-30 00:00:00+00') AS flagged, max(recorded_at) AS latest_at
FROM vehicle_pings
UNION ALL
SELECT 'future_time', 'weather_readings', count(*) FILTER (WHERE recorded_at > TIMESTAMPTZ '2026-03-30 00:00:00+00'),
       max(recorded_at) FROM weather_readings
UNION ALL
SELECT 'future_time', 'vehicle_polls', count(*) FILTER (WHERE received_at > TIMESTAMPTZ '2026-03-30 00:00:00+00'),
       max(received_at) FROM vehicle_polls
UNION ALL
SELECT 'future_time', 'weather_payloads', count(*) FILTER (WHERE received_at > TIMESTAMPTZ '2026-03-30 00:00:00+00'),
       max(received_at) FROM weather_payloads
UNION ALL
SELECT 'stale_weather', location_code,
       CASE WHEN max(recorded_at) FILTER (WHERE recorded_at <= TIMESTAMPTZ '2026-03-30 00:00:00+00')
                 < TIMESTAMPTZ '2026-03-29 22:00:00+00' THEN 1 ELSE 0 END,
       max(recorded_at) FILTER (WHERE recorded_at <= TIMESTAMPTZ '2026-03-30 00:00:00+00')
FROM weather_readings GROUP BY location_code
"""


def _report(table: str, rule: str, fail: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{rule}' AS rule_name,
       count(*) FILTER (WHERE NOT coalesce({fail}, false)) AS passed_count,
       count(*) FILTER (WHERE coalesce({fail}, false)) AS failed_count FROM {table}"""


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _report("vehicle_pings", "latitude_range", "latitude IS NOT NULL AND NOT latitude BETWEEN 47.0 AND 48.0"),
    _report("vehicle_pings", "longitude_range", "longitude IS NOT NULL AND NOT longitude BETWEEN 18.5 AND 19.5"),
    _report("vehicle_pings", "bearing_range", "bearing IS NOT NULL AND NOT bearing BETWEEN 0 AND 360"),
    _report("vehicle_pings", "vehicle_id_not_null", "vehicle_id IS NULL"),
    _report("weather_readings", "temperature_range", "temperature_c IS NOT NULL AND NOT temperature_c BETWEEN -50 AND 50"),
    _report("weather_readings", "humidity_range", "humidity_pct IS NOT NULL AND NOT humidity_pct BETWEEN 0 AND 100"),
    _report("weather_readings", "wind_range", "wind_speed_ms IS NOT NULL AND NOT wind_speed_ms BETWEEN 0 AND 50"),
    _report("weather_readings", "weather_code_not_null", "weather_code IS NULL"),
])
