-- Kilometres driven, fuel used and fuel added per vehicle and UTC day.
WITH parsed AS (
    SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS lat, CASE WHEN isfinite(lng0) THEN lng0 END AS lng
    FROM (SELECT DISTINCT seq, vehicle_id, ts_ms, fuel_level,
            CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
            CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng0
          FROM sensor_readings)
), places AS (
    SELECT vehicle_id, ts_ms, (ts_ms - lag(ts_ms) OVER w) / 3600000.0 AS hours,
        pow(sin(radians(lat - lag(lat) OVER w) / 2), 2) + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * pow(sin(radians(lng - lag(lng) OVER w) / 2), 2) AS a
    FROM parsed WHERE lat IS NOT NULL AND lng IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts_ms, seq)
), fuels AS (
    SELECT vehicle_id, ts_ms, fuel_level - lag(fuel_level) OVER (PARTITION BY vehicle_id ORDER BY ts_ms, seq) AS rise
    FROM parsed WHERE fuel_level BETWEEN 0 AND 100
), steps AS (
    SELECT vehicle_id, ts_ms, 1 AS n, 0.0 AS km, 0.0 AS used, 0.0 AS added FROM parsed
    UNION ALL
    SELECT vehicle_id, ts_ms, 0, km, 0, 0
    FROM (SELECT *, 6371.0 * 2 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) AS km FROM places WHERE a IS NOT NULL) WHERE km <= 200 * hours
    UNION ALL
    SELECT vehicle_id, ts_ms, 0, 0, greatest(-rise, 0), greatest(rise, 0) FROM fuels WHERE rise IS NOT NULL
)
SELECT vehicle_id, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS recorddate, sum(n)::BIGINT AS readings,
    sum(km)::DOUBLE AS km, sum(used)::DOUBLE AS fuel_used, sum(added)::DOUBLE AS fuel_added
FROM steps GROUP BY ALL
