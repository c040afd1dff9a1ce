-- Units sent under several spellings of their id, and how often the traffic counts count them too much.
WITH readings AS (
    SELECT DISTINCT seq, vehicle_id, ts_ms, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms,
        regexp_replace(nfc_normalize(upper(split_part(vehicle_id, '#', 1))), '^\s+|\s+$', '', 'g') AS unit_id
    FROM sensor_readings
), flagged AS (
    SELECT *, coalesce(b_ms - lag(b_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, seq) > 3600000, true) AS new_id,
        coalesce(b_ms - lag(b_ms) OVER (PARTITION BY unit_id ORDER BY ts_ms, seq) > 3600000, true) AS new_unit
    FROM readings
)
SELECT unit_id, count(DISTINCT vehicle_id) AS spellings, count(*) AS readings,
    count(*) FILTER (new_id) AS counted, count(*) FILTER (new_unit) AS counted_merged,
    count(*) FILTER (new_id) - count(*) FILTER (new_unit) AS overcount
FROM flagged GROUP BY unit_id HAVING count(DISTINCT vehicle_id) > 1
