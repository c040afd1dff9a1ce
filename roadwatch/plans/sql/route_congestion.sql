-- Hourly mean speed per route against the route's 85th percentile of speed.
WITH usable AS (
    SELECT DISTINCT seq, route_id, vehicle_id, speed, make_timestamp((ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) * 1000) AS hour
    FROM sensor_readings WHERE speed >= 0 AND isfinite(speed)
), free AS (
    SELECT route_id, quantile_cont(speed, 0.85) AS free_flow_speed FROM usable GROUP BY route_id
), hourly AS (
    SELECT route_id, hour, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS mean_speed
    FROM usable GROUP BY route_id, hour
)
SELECT h.route_id AS routeid, hour, readings, vehicles, mean_speed, free_flow_speed,
       CASE WHEN free_flow_speed <> 0 THEN mean_speed / free_flow_speed END AS speed_index
FROM hourly h JOIN free f ON h.route_id IS NOT DISTINCT FROM f.route_id
