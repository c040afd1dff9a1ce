-- Readings and vehicles per web-map tile at zoom 14 and hour.
WITH parsed AS (
    SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS lat, CASE WHEN isfinite(lng0) THEN lng0 END AS lng
    FROM (SELECT *,
            CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
            CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng0
          FROM sensor_readings)
), placed AS (
    SELECT DISTINCT seq, vehicle_id, make_timestamp((ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) * 1000) AS hour,
           CAST(floor(16384 * (lng + 180) / 360) AS BIGINT) AS tile_x,
           CAST(floor(16384 * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS BIGINT) AS tile_y
    FROM parsed WHERE abs(lat) <= 85.0511 AND lng >= -180 AND lng < 180
)
SELECT hour, tile_x, tile_y, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
FROM placed GROUP BY hour, tile_x, tile_y
