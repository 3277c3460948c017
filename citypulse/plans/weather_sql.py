"""Reference SQL (DuckDB dialect) for the weather queries."""

from citypulse.plans.transit_sql import _PERF, _USAGE

_FACTS = """
facts AS (
    SELECT location_code, hour_ts, f.temperature_c, f.humidity_pct, f.wind_speed_ms, f.precipitation_mm,
           f.weather_code
    FROM (
        SELECT location_code, date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS hour_ts,
               arg_max({'temperature_c': temperature_c, 'humidity_pct': humidity_pct,
                        'wind_speed_ms': wind_speed_ms, 'precipitation_mm': precipitation_mm,
                        'weather_code': weather_code},
                       {'r': recorded_at, 'l': loaded_at, 'o': observation_id}) AS f
        FROM weather_readings GROUP BY 1, 2
    )
),
city AS (SELECT * FROM facts WHERE location_code = 'METRO_CENTRAL')
"""

WEATHER_FACT_LOAD_SQL = "WITH " + _FACTS + "SELECT * FROM facts"

CURRENT_WEATHER_SQL = "WITH " + _FACTS + """
SELECT location_code, hour_ts, temperature_c, humidity_pct, wind_speed_ms FROM facts
QUALIFY row_number() OVER (PARTITION BY location_code ORDER BY hour_ts DESC) = 1
"""

WEATHER_TREND_SQL = "WITH " + _FACTS + """
SELECT location_code, CAST(hour_ts AS DATE) AS date, count(*) AS hours,
       avg(temperature_c) AS temperature_c, avg(humidity_pct) AS humidity_pct
FROM facts GROUP BY 1, 2
"""

WEATHER_DISTRIBUTION_SQL = "WITH " + _FACTS + """,
d AS (SELECT location_code, weather_code, count(*) AS hours FROM facts GROUP BY 1, 2)
SELECT d.location_code, d.weather_code, c.description, d.hours,
       d.hours / sum(d.hours) OVER (PARTITION BY d.location_code) AS share
FROM d LEFT JOIN weather_codes c ON c.weather_code = d.weather_code
"""

WIND_BY_HOUR_SQL = "WITH " + _FACTS + """
SELECT location_code, CAST(hour(hour_ts) AS INTEGER) AS hour, count(wind_speed_ms) AS hours,
       avg(wind_speed_ms) AS wind_speed_ms
FROM facts GROUP BY 1, 2
"""

HUMIDITY_VS_TEMPERATURE_SQL = "WITH " + _FACTS + """
SELECT location_code, hour_ts, temperature_c, humidity_pct FROM facts
WHERE temperature_c IS NOT NULL AND humidity_pct IS NOT NULL
"""

WEATHER_HOUR_PROFILE_SQL = "WITH " + _FACTS + """,
f AS (SELECT * FROM city WHERE hour_ts >= TIMESTAMP '2026-03-23' AND hour_ts < TIMESTAMP '2026-03-30'),
m AS (SELECT CAST(hour(hour_ts) AS INTEGER) AS hour, avg(temperature_c) AS t, avg(humidity_pct) AS h,
             avg(wind_speed_ms) AS w, avg(precipitation_mm) AS p FROM f GROUP BY 1)
SELECT CAST(g.hour AS INTEGER) AS hour, coalesce(m.t, 10.0) AS temperature_c, coalesce(m.h, 70.0) AS humidity_pct,
       coalesce(m.w, 5.0) AS wind_speed_ms, coalesce(m.p, 0.0) AS precipitation_mm
FROM range(24) g(hour) LEFT JOIN m ON m.hour = g.hour
"""

USAGE_VS_TEMPERATURE_SQL = "WITH " + _USAGE + "," + _FACTS + """,
u AS (SELECT hour_ts, count(DISTINCT vehicle_id) AS vehicles, count(*) AS events FROM usage GROUP BY 1)
SELECT u.hour_ts, u.vehicles, u.events, c.temperature_c FROM u JOIN city c USING (hour_ts)
WHERE c.temperature_c IS NOT NULL
"""

WEATHER_IMPACT_BY_ROUTE_SQL = "WITH " + _PERF + "," + _FACTS + """
SELECT p.route_id, w.description AS condition, count(*) AS hours, avg(p.total_trips) AS avg_trips,
       avg(p.unique_vehicles) AS avg_vehicles
FROM perf p JOIN city c USING (hour_ts) LEFT JOIN weather_codes w ON w.weather_code = c.weather_code
GROUP BY 1, 2
"""

RAIN_IMPACT_SQL = "WITH " + _USAGE + "," + _FACTS + """,
u AS (SELECT hour_ts, count(*) AS events, count(DISTINCT vehicle_id) AS vehicles FROM usage GROUP BY 1)
SELECT CASE WHEN c.precipitation_mm > 0 THEN 'wet' ELSE 'dry' END AS condition, count(*) AS hours,
       avg(u.events) AS avg_events, avg(u.vehicles) AS avg_vehicles
FROM u JOIN city c USING (hour_ts) WHERE c.precipitation_mm IS NOT NULL GROUP BY 1
"""

USAGE_WEATHER_ALIGNED_SQL = "WITH " + _USAGE + "," + _FACTS + """,
uh AS (SELECT hour_ts AS period_start, count(*) AS events, count(DISTINCT vehicle_id) AS vehicles FROM usage GROUP BY 1),
ud AS (SELECT CAST(CAST(hour_ts AS DATE) AS TIMESTAMP) AS period_start, count(*) AS events,
              count(DISTINCT vehicle_id) AS vehicles FROM usage GROUP BY 1),
wh AS (SELECT hour_ts AS period_start, avg(temperature_c) AS t, avg(humidity_pct) AS h, avg(wind_speed_ms) AS w,
              sum(precipitation_mm) AS p FROM city GROUP BY 1),
wd AS (SELECT CAST(CAST(hour_ts AS DATE) AS TIMESTAMP) AS period_start, avg(temperature_c) AS t,
              avg(humidity_pct) AS h, avg(wind_speed_ms) AS w, sum(precipitation_mm) AS p FROM city GROUP BY 1)
SELECT 'hour' AS grain, period_start, events, vehicles, t AS temperature_c, h AS humidity_pct,
       w AS wind_speed_ms, CAST(p AS DOUBLE) AS precipitation_mm FROM uh JOIN wh USING (period_start)
UNION ALL
SELECT 'day', period_start, events, vehicles, t, h, w, CAST(p AS DOUBLE) FROM ud JOIN wd USING (period_start)
"""

LATEST_WEATHER_PAYLOADS_SQL = """
SELECT id, received_at, payload FROM weather_payloads
WHERE received_at > TIMESTAMPTZ '2026-03-28 00:00:00+00'
ORDER BY received_at DESC, id LIMIT 200
"""

_OBSERVATIONS = """
valid AS (
    SELECT * FROM weather_payloads
    WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
),
timed AS (
    SELECT *,
           coalesce(
               try_strptime(regexp_replace(json_extract_string(payload, '$.current_weather.time'), 'Z$', ''), '%Y-%m-%dT%H:%M'),
               try_strptime(regexp_replace(json_extract_string(payload, '$.hourly.time[0]'), 'Z$', ''), '%Y-%m-%dT%H:%M'),
               TIMESTAMP '2026-03-30 00:00:00') AS rec
    FROM valid
),
indexed AS (
    SELECT *,
           coalesce(list_position(
               list_transform(CAST(json_extract(payload, '$.hourly.time') AS VARCHAR[]),
                              lambda t: try_strptime(regexp_replace(t, 'Z$', ''), '%Y-%m-%dT%H:%M')),
               date_trunc('hour', rec)), 1) AS pos
    FROM timed
),
obs AS (
    SELECT 'METRO_CENTRAL' AS location_code, rec AS recorded_at,
           CAST(round(coalesce(TRY_CAST(json_extract(payload, '$.current_weather.temperature') AS DECIMAL(20,6)),
                 TRY_CAST(json_extract(payload, '$.hourly.temperature_2m') AS DECIMAL(20,6)[])[pos]), 2) AS DECIMAL(5,2)) AS temperature_c,
           CAST(round(TRY_CAST(json_extract(payload, '$.hourly.relative_humidity_2m') AS DECIMAL(20,6)[])[pos], 2) AS DECIMAL(5,2)) AS humidity_pct,
           CAST(round(coalesce(TRY_CAST(json_extract(payload, '$.current_weather.windspeed') AS DECIMAL(20,6)),
                 TRY_CAST(json_extract(payload, '$.hourly.wind_speed_10m') AS DECIMAL(20,6)[])[pos]), 2) AS DECIMAL(6,2)) AS wind_speed_ms,
           CAST(round(TRY_CAST(json_extract(payload, '$.hourly.precipitation') AS DECIMAL(20,6)[])[pos], 2) AS DECIMAL(6,2)) AS precipitation_mm,
           json_extract_string(payload, '$.current_weather.weathercode') AS weather_code,
           source AS source_system, id AS payload_id, received_at
    FROM indexed
),
merged AS (
    SELECT * FROM obs
    QUALIFY row_number() OVER (PARTITION BY location_code, recorded_at ORDER BY received_at DESC, payload_id DESC) = 1
)
"""

WEATHER_PAYLOAD_INGEST_SQL = "WITH " + _OBSERVATIONS + """
SELECT location_code, recorded_at, temperature_c, humidity_pct, wind_speed_ms, precipitation_mm, weather_code,
       source_system, payload_id
FROM merged
"""

WEATHER_HOURLY_CHAIN_SQL = "WITH " + _OBSERVATIONS + """
SELECT date_trunc('hour', recorded_at) AS hour_ts, temperature_c, humidity_pct, wind_speed_ms, precipitation_mm,
       weather_code
FROM merged
QUALIFY row_number() OVER (PARTITION BY location_code, date_trunc('hour', recorded_at) ORDER BY recorded_at DESC) = 1
"""

# whole hundredths, so that halves round away from zero exactly
WIND_SPEED_UNITS_SQL = """
SELECT observation_id,
       sign(v) * ((abs(v) * 20 + 36) // 72) / 100.0 AS speed_ms,
       sign(v) * ((abs(v) * 36 + 5) // 10) / 100.0 AS speed_kmh
FROM (SELECT observation_id, CAST(wind_speed_ms * 100 AS BIGINT) AS v FROM weather_readings WHERE wind_speed_ms IS NOT NULL)
"""
