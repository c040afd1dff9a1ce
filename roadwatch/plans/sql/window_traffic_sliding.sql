-- Newly seen vehicles per route and type in 30 s windows sliding every 10 s.
WITH bucketed AS (
    SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms
    FROM sensor_readings
), ordered AS (
    SELECT *, lag(b_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, seq) AS prev_b_ms
    FROM bucketed
), new_readings AS (
    SELECT * FROM ordered WHERE prev_b_ms IS NULL OR b_ms - prev_b_ms > 3600000
), starts AS (
    SELECT route_id, vehicle_type,
           unnest([0, 10000, 20000]) + (b_ms - ((b_ms % 10000) + 10000) % 10000) - 20000 AS w_ms
    FROM new_readings
)
SELECT route_id AS routeid, vehicle_type AS vehicletype, count(*) AS totalcount,
       make_timestamp((w_ms + 30000) * 1000) AS timestamp,
       strftime(make_timestamp((w_ms + 30000) * 1000), '%Y-%m-%d') AS recorddate
FROM starts GROUP BY route_id, vehicle_type, w_ms
