-- Every reading within 30 km of the default point of interest, with its distance; repeats kept.
WITH parsed AS (
    SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS lat, CASE WHEN isfinite(lng0) THEN lng0 END AS lng
    FROM (SELECT *,
            CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
            CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng0
          FROM sensor_readings)
), measured AS (
    SELECT *, pow(sin(radians(34.06454 - lat) / 2), 2) + cos(radians(lat)) * cos(radians(34.06454)) * pow(sin(radians(-96.594215 - lng) / 2), 2) AS a FROM parsed WHERE lat IS NOT NULL AND lng IS NOT NULL
), hits AS (
    SELECT *, 6371.0 * 2 * atan2(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END), sqrt(1 - CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance,
           make_timestamp((ts_ms - ((ts_ms % 5000) + 5000) % 5000) * 1000) AS bucket
    FROM measured
)
SELECT vehicle_id AS vehicleid, distance, vehicle_type AS vehicletype, bucket AS timestamp, lat, lng
FROM hits WHERE distance <= 30.0
