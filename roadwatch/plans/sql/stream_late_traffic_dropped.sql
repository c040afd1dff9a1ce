-- Readings whose 5 s bucket is over 60 s behind the greatest bucket of any smaller seq.
WITH arrived AS (
    SELECT DISTINCT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b_ms FROM sensor_readings
), compared AS (
    SELECT *, (max(b_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - b_ms) // 1000 AS late_s
    FROM arrived
)
SELECT * EXCLUDE (b_ms, late_s), make_timestamp(b_ms * 1000) AS batch_ts, late_s FROM compared WHERE late_s > 60
