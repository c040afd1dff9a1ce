-- The earliest reading per vehicle and 5 s bucket.
WITH bucketed AS (
    SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms FROM sensor_readings
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, b_ms ORDER BY ts_ms, seq) AS rn
    FROM bucketed
)
SELECT seq, vehicle_id, vehicle_type, route_id, longitude, latitude, ts_ms, speed, fuel_level,
       make_timestamp(b_ms * 1000) AS batch_ts
FROM ranked WHERE rn = 1
