-- Every reading with the start of its 5 s batch bucket.
SELECT seq, vehicle_id, vehicle_type, route_id, longitude, latitude, ts_ms, speed, fuel_level,
       make_timestamp((ts_ms - ((ts_ms % 5000) + 5000) % 5000) * 1000) AS batch_ts
FROM sensor_readings
