-- Running count of newly seen vehicles per route and type that never restarts.
WITH bucketed AS (
    SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms
    FROM sensor_readings
), ordered AS (
    SELECT *, lag(b_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, seq) AS prev_b_ms
    FROM bucketed
), new_readings AS (
    SELECT * FROM ordered WHERE prev_b_ms IS NULL OR b_ms - prev_b_ms > 3600000
), new_counts AS (
    SELECT route_id, vehicle_type, b_ms, count(*) AS n
    FROM new_readings GROUP BY route_id, vehicle_type, b_ms
)
SELECT route_id AS routeid, vehicle_type AS vehicletype,
       CAST(sum(n) OVER (PARTITION BY route_id, vehicle_type ORDER BY b_ms
                         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS totalcount,
       make_timestamp(b_ms * 1000) AS timestamp,
       strftime(make_timestamp(b_ms * 1000), '%Y-%m-%d') AS recorddate
FROM new_counts
