-- Periods of activity per vehicle, split at idle gaps over an hour.
WITH bucketed AS (
    SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms FROM sensor_readings
), ordered AS (
    SELECT *, lag(b_ms) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, seq) AS prev_b_ms
    FROM bucketed
), numbered AS (
    SELECT *, sum(CASE WHEN prev_b_ms IS NULL OR b_ms - prev_b_ms > 3600000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY vehicle_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS run
    FROM ordered
)
SELECT vehicle_id, make_timestamp(min(b_ms) * 1000) AS run_start,
       make_timestamp(max(b_ms) * 1000) AS run_end, count(*) AS readings
FROM numbered GROUP BY vehicle_id, run
