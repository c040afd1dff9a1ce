-- Readings of vehicles not seen within the past idle hour, with their 5 s bucket.
WITH bucketed AS (
    SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms
    FROM sensor_readings
), ordered AS (
    SELECT *, lag(b_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, seq) AS prev_b_ms
    FROM bucketed
), new_readings AS (
    SELECT * FROM ordered WHERE prev_b_ms IS NULL OR b_ms - prev_b_ms > 3600000
)
SELECT seq, vehicle_id, vehicle_type, route_id, longitude, latitude, ts_ms, speed, fuel_level,
       make_timestamp(b_ms * 1000) AS batch_ts
FROM new_readings
