"""Reference SQL (DuckDB dialect) for the transit queries, over the landed
tables registered as views under their own names. The tests compare each
Spark job with the statement of the same name. The nearest stop here is an
exhaustive search over all stops, the law the grid search must satisfy.
"""

# Dimension and usage building blocks shared by the statements below.
_DIMENSIONS = """
route_load AS (
    SELECT route_id, loaded_at,
           arg_max({'agency_id': agency_id, 'long': route_long_name, 'short': route_short_name,
                    'rtype': route_type}, row_id) AS v
    FROM gtfs_routes WHERE route_id IS NOT NULL GROUP BY route_id, loaded_at
),
dim_route AS (
    -- whole per-load records, so a NULL field of the chosen load stays NULL
    SELECT route_id, last.name AS route_name, first.agency_id AS agency_id, last.rtype AS route_type,
           CAST(first.loaded_at AT TIME ZONE 'UTC' AS DATE) AS valid_from
    FROM (
        SELECT route_id,
               arg_max({'name': coalesce(v.long, v.short), 'rtype': CAST(TRY_CAST(v.rtype AS INTEGER) AS VARCHAR)},
                       loaded_at) AS last,
               arg_min({'agency_id': v.agency_id, 'loaded_at': loaded_at}, loaded_at) AS first
        FROM route_load GROUP BY route_id
    )
    UNION ALL
    SELECT 'UNKNOWN', NULL, NULL, NULL, NULL
),
stop_load AS (
    SELECT stop_id, loaded_at,
           arg_max({'name': stop_name, 'lat': stop_lat, 'lon': stop_lon, 'zone': zone_id}, row_id) AS v
    FROM gtfs_stops
    WHERE stop_id IS NOT NULL AND (location_type IS NULL OR location_type IN ('', '0'))
    GROUP BY stop_id, loaded_at
),
dim_stop AS (
    SELECT stop_id, v.name AS stop_name,
           CAST(round(TRY_CAST(trim(v.lat) AS DECIMAL(38,10)), 6) AS DECIMAL(9,6)) AS latitude,
           CAST(round(TRY_CAST(trim(v.lon) AS DECIMAL(38,10)), 6) AS DECIMAL(9,6)) AS longitude,
           v.zone AS zone
    FROM (SELECT stop_id, arg_max(v, loaded_at) AS v FROM stop_load GROUP BY stop_id)
),
cand AS (SELECT stop_id, latitude AS s_lat, longitude AS s_lon FROM dim_stop
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""

_USAGE = _DIMENSIONS + """,
located AS (
    SELECT *, date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS hour_ts
    FROM vehicle_pings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
firsts AS (
    SELECT * FROM located
    QUALIFY vehicle_id IS NULL
         OR row_number() OVER (PARTITION BY vehicle_id, hour_ts ORDER BY id) = 1
),
nearest AS (
    SELECT f.id, min({'d2': (f.latitude - c.s_lat) * (f.latitude - c.s_lat)
                           + (f.longitude - c.s_lon) * (f.longitude - c.s_lon),
                      'stop_id': c.stop_id}) AS best
    FROM firsts f, cand c GROUP BY f.id
),
usage AS (
    SELECT f.id AS ping_id, f.hour_ts,
           CASE WHEN r.route_id IS NOT NULL THEN r.route_id ELSE 'UNKNOWN' END AS route_id,
           n.best.stop_id AS stop_id, f.trip_id, f.vehicle_id, f.delay_seconds,
           CAST(NULL AS DECIMAL(5,2)) AS occupancy_pct, 1 AS events_count
    FROM firsts f
    LEFT JOIN nearest n ON n.id = f.id
    LEFT JOIN dim_route r ON r.route_id = replace(f.route_id, 'NVT_', '')
)
"""

TRANSPORT_USAGE_LOAD_SQL = "WITH " + _USAGE + "SELECT * FROM usage"

NEAREST_STOP_MATCH_SQL = "WITH " + _DIMENSIONS + """,
pts AS (SELECT id, latitude, longitude FROM vehicle_pings
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
best AS (
    SELECT p.id, min({'d2': (p.latitude - c.s_lat) * (p.latitude - c.s_lat)
                           + (p.longitude - c.s_lon) * (p.longitude - c.s_lon),
                      'stop_id': c.stop_id}) AS b
    FROM pts p, cand c GROUP BY p.id
)
SELECT p.id AS ping_id, b.b.stop_id AS stop_id, CAST(b.b.d2 AS DOUBLE) AS distance_deg2
FROM pts p LEFT JOIN best b ON b.id = p.id
"""

ROUTE_DIMENSION_LOAD_SQL = "WITH " + _DIMENSIONS + """
SELECT route_id, route_name, agency_id, route_type, valid_from, CAST(NULL AS DATE) AS valid_to FROM dim_route
"""

STOP_DIMENSION_LOAD_SQL = "WITH " + _DIMENSIONS + """
SELECT stop_id, stop_name, latitude, longitude, zone FROM dim_stop
"""

_PERF = _USAGE + """,
perf AS (
    SELECT hour_ts, route_id, count(*) AS total_trips, count(DISTINCT vehicle_id) AS unique_vehicles,
           avg(delay_seconds) AS avg_delay_seconds, CAST(sum(delay_seconds) AS BIGINT) AS total_delay_seconds
    FROM usage GROUP BY hour_ts, route_id
)
"""

ROUTE_PERFORMANCE_HOURLY_SQL = "WITH " + _PERF + "SELECT * FROM perf"

REALTIME_VEHICLE_LOAD_SQL = ROUTE_PERFORMANCE_HOURLY_SQL

ROUTE_PERFORMANCE_DAILY_SQL = "WITH " + _USAGE + """
SELECT CAST(hour_ts AS DATE) AS kpi_date, route_id, count(*) AS total_trips,
       count(DISTINCT vehicle_id) AS unique_vehicles,
       CAST(round(CAST(sum(delay_seconds) AS DECIMAL(38,6)) / count(delay_seconds)) AS INTEGER) AS avg_delay_seconds,
       CAST(sum(delay_seconds) AS BIGINT) AS total_delay_seconds
FROM usage GROUP BY 1, 2
"""

LOAD_SUMMARY_SQL = "WITH " + _USAGE + """
SELECT CAST(hour_ts AS DATE) AS load_date, count(*) AS facts, count(DISTINCT route_id) AS routes,
       count(DISTINCT hour_ts) AS hours, count(DISTINCT vehicle_id) AS vehicles
FROM usage GROUP BY 1
"""

DASHBOARD_SUMMARY_REFRESH_SQL = "WITH " + _USAGE + """,
periods AS (
    SELECT unnest(['hour', 'day', 'week', 'month']) AS grain, * FROM usage
)
SELECT grain, CAST(date_trunc(grain, hour_ts) AS TIMESTAMP) AS period_start, route_id, count(*) AS events,
       count(DISTINCT vehicle_id) AS vehicles, avg(delay_seconds) AS avg_delay_seconds
FROM periods GROUP BY GROUPING SETS ((1, 2, route_id), (1, 2))
"""

SERVICE_GAP_REPORT_SQL = "WITH " + _USAGE + """,
ran AS (SELECT hour_ts, route_id, count(*) AS trips FROM usage GROUP BY ALL),
hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-03-23', TIMESTAMP '2026-03-29 23:00', INTERVAL 1 HOUR)) AS hour_ts
)
SELECT h.hour_ts, r.route_id, (a.trips + b.trips + c.trips) / 3.0 AS expected_trips
FROM hours h CROSS JOIN (SELECT route_id FROM dim_route WHERE route_id <> 'UNKNOWN') r
JOIN ran a ON a.route_id = r.route_id AND a.hour_ts = h.hour_ts - INTERVAL 7 DAY
JOIN ran b ON b.route_id = r.route_id AND b.hour_ts = h.hour_ts - INTERVAL 14 DAY
JOIN ran c ON c.route_id = r.route_id AND c.hour_ts = h.hour_ts - INTERVAL 21 DAY
WHERE h.hour_ts IN (SELECT hour_ts FROM ran)
  AND NOT EXISTS (SELECT 1 FROM ran n WHERE n.route_id = r.route_id AND n.hour_ts = h.hour_ts)
"""

FEED_GAP_REPORT_SQL = """
WITH times AS (
    SELECT 'vehicle_pings' AS feed, 600 AS every, recorded_at AS t FROM vehicle_pings
    UNION ALL SELECT 'vehicle_polls', 600, received_at FROM vehicle_polls
    UNION ALL SELECT 'weather_payloads', 3600, received_at FROM weather_payloads
),
slots AS (SELECT DISTINCT feed, every, CAST(floor(epoch_us(t) / 1000000 / every) AS BIGINT) AS slot FROM times),
steps AS (SELECT *, lag(slot) OVER (PARTITION BY feed ORDER BY slot) AS before FROM slots)
SELECT feed, make_timestamp((before + 1) * every * 1000000) AS gap_start, make_timestamp(slot * every * 1000000) AS gap_end,
       slot - before - 1 AS missed_slots
FROM steps WHERE slot > before + 1
"""

TRANSPORT_EVENTS_RAW_SQL = "WITH " + _DIMENSIONS + """,
pts AS (SELECT * FROM vehicle_pings WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
best AS (
    SELECT p.id, min({'d2': (p.latitude - c.s_lat) * (p.latitude - c.s_lat)
                           + (p.longitude - c.s_lon) * (p.longitude - c.s_lon),
                      'stop_id': c.stop_id}) AS b
    FROM pts p, cand c GROUP BY p.id
)
SELECT p.id AS ping_id, coalesce(replace(p.route_id, 'NVT_', ''), '') AS route_id, b.b.stop_id AS stop_id,
       p.trip_id, p.vehicle_id, p.delay_seconds, p.latitude, p.longitude, p.recorded_at,
       CASE WHEN p."timestamp" <> 0 THEN to_timestamp(p."timestamp") END AS source_timestamp,
       'NVT_REALTIME' AS source_system
FROM pts p LEFT JOIN best b ON b.id = p.id
"""

TIME_DIMENSION_BUILD_SQL = """
WITH hours AS (
    SELECT DISTINCT date_trunc('hour', recorded_at AT TIME ZONE 'UTC') AS ts FROM vehicle_pings WHERE recorded_at IS NOT NULL
    UNION
    SELECT TIMESTAMP '2026-03-23 00:00:00' + to_hours(CAST(range AS BIGINT)) FROM range(217)
)
SELECT CAST(epoch(ts) // 3600 AS BIGINT) AS time_key, ts, CAST(ts AS DATE) AS date,
       CAST(hour(ts) AS SMALLINT) AS hour, CAST(dayofweek(ts) AS SMALLINT) AS day_of_week,
       CAST(weekofyear(ts) AS SMALLINT) AS week, CAST(month(ts) AS SMALLINT) AS month,
       CAST(year(ts) AS SMALLINT) AS year, dayofweek(ts) IN (0, 6) AS is_weekend, false AS is_holiday
FROM hours
"""

DELAY_ANOMALY_ALERTS_SQL = f"""
WITH hours AS (
  SELECT * FROM ({ROUTE_PERFORMANCE_HOURLY_SQL}) WHERE avg_delay_seconds IS NOT NULL AND route_id <> 'UNKNOWN'
), scored AS (
  SELECT h.hour_ts, h.route_id, h.avg_delay_seconds, count(*) AS history_hours,
         (h.avg_delay_seconds - avg(b.avg_delay_seconds)) / nullif(stddev_samp(b.avg_delay_seconds), 0) AS z_score
  FROM hours h JOIN hours b
    ON b.route_id = h.route_id AND b.hour_ts >= h.hour_ts - INTERVAL 7 DAY AND b.hour_ts < h.hour_ts
  GROUP BY h.hour_ts, h.route_id, h.avg_delay_seconds
  HAVING count(*) >= 24 AND min(b.avg_delay_seconds) < max(b.avg_delay_seconds)
)
SELECT *, abs(z_score) > 3 AS is_anomaly FROM scored
"""

STOP_VISITS_SQL = f"""
WITH at_stop AS (
  SELECT p.id, p.vehicle_id, p.recorded_at, CASE WHEN round(n.distance_deg2 * 1e12) <= 1000000 THEN n.stop_id END AS stop_id
  FROM vehicle_pings p JOIN ({NEAREST_STOP_MATCH_SQL}) n ON n.ping_id = p.id
  WHERE p.vehicle_id <> ''
), marked AS (
  SELECT *, CASE WHEN lag(stop_id) OVER w IS NOT DISTINCT FROM stop_id
                  AND recorded_at - lag(recorded_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM at_stop WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, id)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY recorded_at, id) AS visit FROM marked
)
SELECT arg_min(id, (recorded_at, id)) AS first_ping_id, vehicle_id, stop_id,
       min(recorded_at) AS arrived_at, max(recorded_at) AS last_seen_at, count(*) AS pings
FROM runs WHERE stop_id IS NOT NULL GROUP BY vehicle_id, visit, stop_id
"""

TRIP_RECONSTRUCTION_SQL = """
WITH used AS (
  SELECT *, radians(CAST(latitude AS DOUBLE)) AS lat, radians(CAST(longitude AS DOUBLE)) AS lon FROM vehicle_pings
  WHERE latitude BETWEEN 47.0 AND 48.0 AND longitude BETWEEN 18.5 AND 19.5 AND vehicle_id <> '' AND trip_id <> ''
), steps AS (
  SELECT *, CASE WHEN recorded_at - lag(recorded_at) OVER w <= INTERVAL 2 HOUR THEN 0 ELSE 1 END AS starts,
         2 * 6371 * asin(sqrt(sin((lat - lag(lat) OVER w) / 2) ** 2
                              + cos(lat) * cos(lag(lat) OVER w) * sin((lon - lag(lon) OVER w) / 2) ** 2)) AS km
  FROM used WINDOW w AS (PARTITION BY vehicle_id, trip_id ORDER BY recorded_at, id)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY vehicle_id, trip_id ORDER BY recorded_at, id) AS trip FROM steps
), trips AS (
  SELECT arg_min(id, (recorded_at, id)) AS first_ping_id, vehicle_id, trip_id,
         arg_min(coalesce(replace(route_id, 'NVT_', ''), ''), (recorded_at, id)) AS route_id,
         min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS pings,
         sum(CASE WHEN starts = 0 THEN km ELSE 0 END) AS distance_km
  FROM runs GROUP BY vehicle_id, trip_id, trip
)
SELECT *, CASE WHEN ended_at > started_at THEN distance_km / (epoch_us(ended_at) - epoch_us(started_at)) * 3.6e9 END AS speed_kmh
FROM trips
"""

HEADWAY_REGULARITY_SQL = f"""
WITH arrivals AS (
  SELECT r.route_id, v.stop_id, v.arrived_at
  FROM ({STOP_VISITS_SQL}) v JOIN vehicle_pings p ON p.id = v.first_ping_id
  JOIN (SELECT DISTINCT route_id FROM gtfs_routes) r ON r.route_id = replace(p.route_id, 'NVT_', '')
  WHERE r.route_id <> 'UNKNOWN'
), gaps AS (
  SELECT route_id, stop_id, (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
    PARTITION BY route_id, stop_id, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) ORDER BY arrived_at)) / 1e6 AS headway
  FROM arrivals
)
SELECT route_id, stop_id, count(*) AS headways, avg(headway) AS mean_headway_s,
       CASE WHEN sum(headway) > 0 THEN sum(headway * headway) / (2 * sum(headway)) ELSE 0 END AS mean_wait_s
FROM gaps WHERE headway IS NOT NULL GROUP BY route_id, stop_id
"""

ROUTE_VERSION_HISTORY_SQL = """
WITH loads AS (
  SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS load, lead(loaded_at) OVER (ORDER BY loaded_at) AS next_load
  FROM (SELECT DISTINCT loaded_at FROM gtfs_routes)
), held AS (
  SELECT route_id, load, loaded_at, agency_id, coalesce(route_long_name, route_short_name) AS route_name,
         CAST(try_cast(route_type AS INTEGER) AS VARCHAR) AS route_type
  FROM gtfs_routes JOIN loads USING (loaded_at) WHERE route_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY route_id, loaded_at ORDER BY row_id DESC) = 1
), marked AS (
  SELECT *, CASE WHEN lag(load) OVER w = load - 1
                  AND lag(agency_id) OVER w IS NOT DISTINCT FROM agency_id
                  AND lag(route_name) OVER w IS NOT DISTINCT FROM route_name
                  AND lag(route_type) OVER w IS NOT DISTINCT FROM route_type THEN 0 ELSE 1 END AS starts
  FROM held WINDOW w AS (PARTITION BY route_id ORDER BY load)
), versions AS (
  SELECT *, sum(starts) OVER (PARTITION BY route_id ORDER BY load) AS version FROM marked
), spans AS (
  SELECT route_id, version, any_value(agency_id) AS agency_id, any_value(route_name) AS route_name,
         any_value(route_type) AS route_type, min(loaded_at) AS since, max(load) AS load
  FROM versions GROUP BY route_id, version
)
SELECT route_id, version, agency_id, route_name, route_type, CAST(since AS DATE) AS valid_from, CAST(next_load AS DATE) AS valid_to
FROM spans JOIN loads USING (load)
"""
