"""Reference SQL (DuckDB dialect) for the transit dashboards, built on the
usage and performance statements of ``transit_sql``."""

from citypulse.plans.transit_sql import _DIMENSIONS, _PERF, _USAGE

ACTIVE_VEHICLES_NOW_SQL = "WITH " + _USAGE + """
SELECT hour_ts, count(DISTINCT vehicle_id) AS vehicles, count(*) AS events
FROM usage WHERE hour_ts = (SELECT max(hour_ts) FROM usage) GROUP BY hour_ts
"""

ACTIVE_ROUTES_BY_DAY_SQL = "WITH " + _USAGE + """
SELECT CAST(hour_ts AS DATE) AS date,
       count(DISTINCT CASE WHEN route_id <> 'UNKNOWN' THEN route_id END) AS routes, count(*) AS events
FROM usage GROUP BY 1
"""

VEHICLES_BY_HOUR_SQL = "WITH " + _USAGE + """
SELECT CAST(hour(hour_ts) AS INTEGER) AS hour, count(DISTINCT vehicle_id) AS vehicles, count(*) AS events
FROM usage GROUP BY 1
"""

TOP_ROUTES_SQL = "WITH " + _USAGE + """,
r AS (SELECT route_id, count(DISTINCT vehicle_id) AS vehicles, count(*) AS events
      FROM usage WHERE route_id <> 'UNKNOWN' GROUP BY route_id)
SELECT CAST(row_number() OVER (ORDER BY vehicles DESC, route_id) AS INTEGER) AS rank, route_id, vehicles, events
FROM r ORDER BY vehicles DESC, route_id LIMIT 10
"""

ROUTE_TYPE_DISTRIBUTION_SQL = "WITH " + _USAGE + """,
t AS (SELECT d.route_type, count(*) AS events FROM usage u LEFT JOIN dim_route d USING (route_id) GROUP BY 1)
SELECT route_type, events, events / sum(events) OVER () AS share FROM t
"""

SPEED_BY_ROUTE_HOUR_SQL = """
SELECT replace(route_id, 'NVT_', '') AS route_id, CAST(hour(recorded_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS pings, avg(speed) AS speed
FROM vehicle_pings
WHERE speed IS NOT NULL AND replace(route_id, 'NVT_', '') IS NOT NULL AND replace(route_id, 'NVT_', '') <> ''
GROUP BY 1, 2
"""

DELAY_BY_ROUTE_SQL = "WITH " + _USAGE + """
SELECT route_id, count(*) AS events, count(delay_seconds) AS delayed, avg(delay_seconds) AS avg_delay_seconds
FROM usage GROUP BY 1
"""

USAGE_TREND_SQL = "WITH " + _USAGE + """,
p AS (
    SELECT 'day' AS grain, CAST(hour_ts AS DATE) AS period_start, vehicle_id FROM usage
    UNION ALL SELECT 'week', CAST(date_trunc('week', hour_ts) AS DATE), vehicle_id FROM usage
    UNION ALL SELECT 'month', CAST(date_trunc('month', hour_ts) AS DATE), vehicle_id FROM usage
)
SELECT grain, period_start, count(*) AS events, count(DISTINCT vehicle_id) AS vehicles FROM p GROUP BY 1, 2
"""

WEEKDAY_VS_WEEKEND_SQL = "WITH " + _USAGE + """,
u AS (SELECT CAST(hour_ts AS DATE) AS d, CAST(hour(hour_ts) AS INTEGER) AS hour,
             dayofweek(hour_ts) IN (0, 6) AS is_weekend FROM usage),
days AS (SELECT is_weekend, count(DISTINCT d) AS days FROM u GROUP BY 1),
e AS (SELECT is_weekend, hour, count(*) AS events FROM u GROUP BY 1, 2)
SELECT e.is_weekend, e.hour, e.events, days.days, e.events / days.days AS avg_events_per_day
FROM e JOIN days USING (is_weekend)
"""

PERIOD_COMPARISON_SQL = "WITH " + _USAGE + """,
weeks AS (
  SELECT route_id, vehicle_id, hour_ts < TIMESTAMP '2026-03-16' AS earlier FROM usage
  WHERE hour_ts >= TIMESTAMP '2026-03-09' AND hour_ts < TIMESTAMP '2026-03-23'
)
SELECT route_id, count(*) FILTER (earlier) AS first_events, count(*) FILTER (NOT earlier) AS second_events,
       count(DISTINCT vehicle_id) FILTER (earlier) AS first_vehicles,
       count(DISTINCT vehicle_id) FILTER (NOT earlier) AS second_vehicles,
       (count(*) FILTER (NOT earlier) - count(*) FILTER (earlier)) / nullif(count(*) FILTER (earlier), 0) AS change
FROM weeks GROUP BY route_id
"""

BUSIEST_STOPS_SQL = "WITH " + _USAGE + """,
s AS (SELECT stop_id, count(*) AS events FROM usage WHERE stop_id IS NOT NULL GROUP BY 1
      ORDER BY events DESC, stop_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY s.events DESC, s.stop_id) AS INTEGER) AS rank, s.stop_id,
       d.stop_name, d.latitude, d.longitude, s.events
FROM s LEFT JOIN dim_stop d USING (stop_id)
"""

HOURLY_HEATMAP_SQL = "WITH " + _USAGE + """
SELECT CAST(dayofweek(hour_ts) AS INTEGER) AS day_of_week,
""" + ",\n".join(
    f"       count(*) FILTER (WHERE hour(hour_ts) = {h}) AS h{h:02d}" for h in range(24)
) + """
FROM usage GROUP BY 1
"""

DASHBOARD_SLICE_SQL = "WITH " + _USAGE + """,
top AS (SELECT route_id FROM usage WHERE route_id <> 'UNKNOWN' GROUP BY route_id
        ORDER BY count(*) DESC, route_id LIMIT 1)
SELECT u.ping_id, u.hour_ts, CAST(u.hour_ts AS DATE) AS date, CAST(hour(u.hour_ts) AS SMALLINT) AS hour,
       CAST(dayofweek(u.hour_ts) AS SMALLINT) AS day_of_week, dayofweek(u.hour_ts) IN (0, 6) AS is_weekend,
       u.route_id, d.route_name, d.route_type, u.stop_id, u.vehicle_id, u.delay_seconds
FROM usage u JOIN top USING (route_id) LEFT JOIN dim_route d USING (route_id)
WHERE CAST(u.hour_ts AS DATE) >= DATE '2026-03-09' AND CAST(u.hour_ts AS DATE) < DATE '2026-03-16'
"""

ROUTE_HISTORY_PROFILE_SQL = "WITH " + _PERF + """
SELECT route_id, CAST(hour(hour_ts) AS INTEGER) AS hour, avg(unique_vehicles) AS avg_vehicles,
       avg(avg_delay_seconds) AS avg_delay_seconds, count(*) AS samples
FROM perf
WHERE CAST(hour_ts AS DATE) >= DATE '2026-03-30' - INTERVAL 28 DAY AND CAST(hour_ts AS DATE) < DATE '2026-03-30'
  AND dayofweek(hour_ts) = dayofweek(DATE '2026-03-30')
GROUP BY 1, 2
"""

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["_DIMENSIONS"]
