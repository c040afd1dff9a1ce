-- Text coordinates of every reading parsed to numbers; bad text, NaN and infinities give null.
WITH parsed AS (
    SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS lat, CASE WHEN isfinite(lng0) THEN lng0 END AS lng
    FROM (SELECT *,
            CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
            CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng0
          FROM sensor_readings)
)
SELECT seq, vehicle_id, lat, lng FROM parsed
