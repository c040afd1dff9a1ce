-- Rows of both count tables that differ between the readings at most 60 s late and all readings.
WITH arrived AS (
    SELECT DISTINCT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms FROM sensor_readings
), compared AS (
    SELECT *, max(b_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - b_ms AS late_ms FROM arrived
), sides AS (
    SELECT *, 'new' AS side FROM compared
    UNION ALL SELECT *, 'old' FROM compared WHERE coalesce(late_ms <= 60000, true)
), ordered AS (
    SELECT *, lag(b_ms) OVER (PARTITION BY side, vehicle_id ORDER BY ts_ms, seq) AS prev_b_ms FROM sides
), firsts AS (
    SELECT * FROM ordered WHERE prev_b_ms IS NULL OR b_ms - prev_b_ms > 3600000
), gaps AS (
    SELECT side, route_id, vehicle_type, b_ms, count(*) AS n,
           lag(b_ms) OVER (PARTITION BY side, route_id, vehicle_type ORDER BY b_ms) AS before_ms
    FROM firsts GROUP BY side, route_id, vehicle_type, b_ms
), runs AS (
    SELECT *, sum(CASE WHEN before_ms IS NULL OR b_ms - before_ms > 3600000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY side, route_id, vehicle_type ORDER BY b_ms ROWS UNBOUNDED PRECEDING) AS run
    FROM gaps
), counted AS (
    SELECT side, 'total_traffic' AS target, route_id, vehicle_type, b_ms AS at_ms,
           CAST(sum(n) OVER (PARTITION BY side, route_id, vehicle_type, run ORDER BY b_ms ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n
    FROM runs
    UNION ALL
    SELECT side, 'window_traffic', route_id, vehicle_type, b_ms - ((b_ms % 60000) + 60000) % 60000 + 60000 AS at_ms, count(*)
    FROM firsts GROUP BY ALL
), paired AS (
    SELECT target, route_id, vehicle_type, at_ms,
           max(n) FILTER (WHERE side = 'old') AS old_count, max(n) FILTER (WHERE side = 'new') AS new_count
    FROM counted GROUP BY target, route_id, vehicle_type, at_ms
)
SELECT target, route_id AS routeid, vehicle_type AS vehicletype, make_timestamp(at_ms * 1000) AS timestamp,
       strftime(make_timestamp(at_ms * 1000), '%Y-%m-%d') AS recorddate, old_count, new_count
FROM paired WHERE old_count IS DISTINCT FROM new_count
