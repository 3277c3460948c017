"""Reference SQL (DuckDB dialect) for the forecast features and accuracy queries."""

from citypulse.plans.transit_sql import _PERF
from citypulse.plans.weather_sql import _FACTS

FORECAST_FEATURES_SQL = "WITH " + _PERF + "," + _FACTS + """,
hist AS (
    SELECT route_id, CAST(hour(hour_ts) AS INTEGER) AS hour, avg(unique_vehicles) AS v, avg(avg_delay_seconds) AS d
    FROM perf
    WHERE CAST(hour_ts AS DATE) >= DATE '2026-03-02' AND CAST(hour_ts AS DATE) < DATE '2026-03-30'
      AND dayofweek(hour_ts) = 1
    GROUP BY 1, 2
),
w AS (
    SELECT CAST(hour(hour_ts) AS INTEGER) AS hour, avg(temperature_c) AS t, avg(humidity_pct) AS h,
           avg(wind_speed_ms) AS ws, avg(precipitation_mm) AS p
    FROM city WHERE hour_ts >= TIMESTAMP '2026-03-23' AND hour_ts < TIMESTAMP '2026-03-30' GROUP BY 1
)
SELECT DATE '2026-03-30' AS forecast_date, hist.route_id, hist.hour, 1 AS day_of_week, 0 AS is_weekend,
       0 AS is_holiday, 3 AS month, coalesce(hist.v, 5.0) AS unique_vehicles, coalesce(hist.d, 0.0) AS avg_delay_seconds,
       coalesce(w.t, 10.0) AS temperature_c, coalesce(w.h, 70.0) AS humidity_pct, coalesce(w.ws, 5.0) AS wind_speed_ms,
       coalesce(w.p, 0.0) AS precipitation_mm
FROM hist JOIN dim_route r ON r.route_id = hist.route_id AND r.route_id <> 'UNKNOWN'
LEFT JOIN w ON w.hour = hist.hour
"""

ROUTE_CODE_MAPPING_SQL = """
SELECT route_id, CAST(row_number() OVER (ORDER BY route_id COLLATE "C") - 1 AS INTEGER) AS route_code
FROM (SELECT DISTINCT route_id FROM demand_training WHERE route_id IS NOT NULL)
"""

TRAINING_SET_PREPARE_SQL = """
WITH m AS (
    SELECT route_id, CAST(row_number() OVER (ORDER BY route_id COLLATE "C") - 1 AS INTEGER) AS route_code
    FROM (SELECT DISTINCT route_id FROM demand_training WHERE route_id IS NOT NULL)
),
t AS (
    SELECT *, CASE WHEN total_trips IS NULL THEN 0.0
                   ELSE TRY_CAST(replace(total_trips, ',', '') AS DOUBLE) END AS label
    FROM demand_training
)
SELECT t.row_no, coalesce(m.route_code, -1) AS route_code,
       coalesce(CAST(t.hour AS DOUBLE), 0) AS hour, coalesce(CAST(t.day_of_week AS DOUBLE), 0) AS day_of_week,
       coalesce(CAST(t.is_weekend AS DOUBLE), 0) AS is_weekend, coalesce(CAST(t.is_holiday AS DOUBLE), 0) AS is_holiday,
       coalesce(CAST(t.month AS DOUBLE), 0) AS month, coalesce(t.unique_vehicles, 0) AS unique_vehicles,
       coalesce(t.avg_delay_seconds, 0) AS avg_delay_seconds, coalesce(t.temperature_c, 0) AS temperature_c,
       coalesce(t.humidity_pct, 0) AS humidity_pct, coalesce(t.wind_speed_ms, 0) AS wind_speed_ms,
       coalesce(t.precipitation_mm, 0) AS precipitation_mm, t.label
FROM t LEFT JOIN m USING (route_id)
WHERE t.label IS NOT NULL
"""

_LATEST = """
latest AS (
    SELECT forecast_date, route_id, hour, predicted_trips, model_version FROM forecast_history
    QUALIFY row_number() OVER (PARTITION BY forecast_date, route_id, hour
                               ORDER BY published_at DESC, predicted_trips DESC) = 1
)
"""

_COMPARED = "WITH " + _PERF + "," + _LATEST + """,
compared AS (
    SELECT l.forecast_date, l.route_id, l.hour, l.model_version, l.predicted_trips, p.total_trips AS actual_trips,
           CAST(l.predicted_trips - p.total_trips AS BIGINT) AS error
    FROM latest l LEFT JOIN perf p
      ON p.route_id = l.route_id AND CAST(p.hour_ts AS DATE) = l.forecast_date AND hour(p.hour_ts) = l.hour
)
"""

PREDICTED_VS_ACTUAL_SQL = _COMPARED + "SELECT * FROM compared"

ACCURACY_BY_ROUTE_TYPE_SQL = _COMPARED + """
SELECT d.route_type, count(*) AS n, avg(abs(c.error)) AS mae, sqrt(avg(c.error * c.error)) AS rmse
FROM compared c LEFT JOIN dim_route d USING (route_id)
WHERE c.actual_trips IS NOT NULL GROUP BY 1
"""

ACCURACY_TREND_SQL = _COMPARED + """
SELECT forecast_date, model_version, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM compared WHERE actual_trips IS NOT NULL GROUP BY 1, 2
"""

ROUTE_FORECASTS_SQL = "WITH " + _LATEST + """
SELECT forecast_date, route_id, CAST(sum(predicted_trips) AS BIGINT) AS predicted_trips, count(*) AS hours
FROM latest GROUP BY 1, 2
"""
