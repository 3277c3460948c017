"""Reference SQL (DuckDB dialect) for the landing jobs."""

VEHICLE_SPEED_KMH_SQL = """
SELECT id AS ping_id, CAST(round(speed * CAST(3.6 AS DECIMAL(2,1)), 2) AS DECIMAL(7,2)) AS speed_kmh
FROM vehicle_pings WHERE speed IS NOT NULL
"""

RETENTION_SWEEP_SQL = """
SELECT 'vehicle_polls' AS table_name,
       count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00') AS kept_rows,
       count(*) FILTER (WHERE received_at < TIMESTAMPTZ '2026-03-23 00:00:00+00') AS expired_rows
FROM vehicle_polls
UNION ALL
SELECT 'weather_payloads',
       count(*) FILTER (WHERE received_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00'),
       count(*) FILTER (WHERE received_at < TIMESTAMPTZ '2026-03-23 00:00:00+00')
FROM weather_payloads
UNION ALL
SELECT 'weather_readings',
       count(*) FILTER (WHERE recorded_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 180 DAY),
       count(*) FILTER (WHERE recorded_at < TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 180 DAY)
FROM weather_readings
"""

_POLL_ELEMENTS = """
polls AS (
    SELECT id, received_at, payload,
           CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN CAST(payload AS JSON) END AS j
    FROM vehicle_polls
),
lists AS (
    SELECT id, received_at, j, CASE WHEN json_type(j, '$.data.list') = 'ARRAY' THEN json_extract(j, '$.data.list[*]') END AS lst
    FROM polls WHERE j IS NOT NULL
),
elements AS (
    SELECT id, received_at, CAST(generate_subscripts(lst, 1) - 1 AS INTEGER) AS element_index, unnest(lst) AS e
    FROM lists WHERE lst IS NOT NULL
)
"""

MALFORMED_PAYLOAD_QUARANTINE_SQL = "WITH " + _POLL_ELEMENTS + """
SELECT 'vehicle_polls' AS source_table, id, 'unparseable' AS reason FROM polls WHERE j IS NULL
UNION ALL
SELECT DISTINCT 'vehicle_polls', id, 'bad_element' FROM elements WHERE json_type(e) <> 'OBJECT'
UNION ALL
SELECT 'weather_payloads', id, 'unparseable' FROM weather_payloads
WHERE NOT (coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)) OR payload IS NULL
"""

VEHICLE_POLL_INGEST_SQL = "WITH " + _POLL_ELEMENTS + """
SELECT id AS poll_id, element_index,
       CASE WHEN json_type(e, '$.vehicleId') IS NULL THEN '' ELSE json_extract_string(e, '$.vehicleId') END AS vehicle_id,
       CASE WHEN json_type(e, '$.tripId') IS NULL THEN '' ELSE json_extract_string(e, '$.tripId') END AS trip_id,
       CASE WHEN json_type(e, '$.routeId') IS NULL THEN '' ELSE json_extract_string(e, '$.routeId') END AS route_id,
       CASE WHEN json_type(e, '$.location') IS NULL THEN CAST(0 AS DECIMAL(9,6))
            ELSE TRY_CAST(round(TRY_CAST(json_extract(e, '$.location.lat') AS DECIMAL(38,10)), 6) AS DECIMAL(9,6)) END AS latitude,
       CASE WHEN json_type(e, '$.location') IS NULL THEN CAST(0 AS DECIMAL(9,6))
            ELSE TRY_CAST(round(TRY_CAST(json_extract(e, '$.location.lon') AS DECIMAL(38,10)), 6) AS DECIMAL(9,6)) END AS longitude,
       CASE WHEN json_type(e, '$.bearing') IS NULL THEN CAST(0 AS DECIMAL(5,2))
            ELSE TRY_CAST(round(TRY_CAST(json_extract(e, '$.bearing') AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) END AS bearing,
       CASE WHEN json_type(e, '$.speed') IS NULL THEN CAST(0 AS DECIMAL(5,2))
            ELSE TRY_CAST(round(TRY_CAST(json_extract(e, '$.speed') AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) END AS speed,
       CASE WHEN json_type(e, '$.lastUpdateTime') IS NULL THEN CAST(0 AS BIGINT)
            ELSE TRY_CAST(json_extract_string(e, '$.lastUpdateTime') AS BIGINT) END AS last_update_time,
       received_at AS recorded_at
FROM elements WHERE json_type(e) = 'OBJECT'
"""
