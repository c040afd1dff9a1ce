-- Landed readings that break the wire schema or carry unreadable coordinates, with the first reason.
WITH parsed AS (
    SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS lat, CASE WHEN isfinite(lng0) THEN lng0 END AS lng
    FROM (SELECT *,
            CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
            CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng0
          FROM sensor_readings)
)
SELECT DISTINCT seq, CASE
    WHEN vehicle_id IS NULL OR vehicle_type IS NULL OR route_id IS NULL OR longitude IS NULL
      OR latitude IS NULL OR ts_ms IS NULL OR speed IS NULL OR fuel_level IS NULL THEN 'null_field'
    WHEN lng IS NULL THEN 'bad_longitude'
    WHEN lat IS NULL THEN 'bad_latitude' END AS reason
FROM parsed
WHERE vehicle_id IS NULL OR vehicle_type IS NULL OR route_id IS NULL OR longitude IS NULL
   OR latitude IS NULL OR ts_ms IS NULL OR speed IS NULL OR fuel_level IS NULL
   OR lng IS NULL OR lat IS NULL
