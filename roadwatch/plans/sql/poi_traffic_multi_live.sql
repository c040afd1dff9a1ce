-- Vehicles visible per fence at each whole UTC hour, each hit living 120 s.
WITH parsed AS (
    SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS lat, CASE WHEN isfinite(lng0) THEN lng0 END AS lng
    FROM (SELECT *,
            CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
            CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng0
          FROM sensor_readings)
), pairs AS (
    SELECT p.*, f.poi_id, f.poi_lat, f.poi_lng, f.radius_km, pow(sin(radians(poi_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(poi_lat)) * pow(sin(radians(poi_lng - lng) / 2), 2) AS a
    FROM parsed p
    JOIN points_of_interest f
      ON (f.poi_route IS NULL OR p.route_id = f.poi_route)
     AND (f.poi_type IS NULL OR contains(p.vehicle_type, f.poi_type))
    WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL
), hits AS (
    SELECT *, 6371.0 * 2 * atan2(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END), sqrt(1 - CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance,
           make_timestamp((ts_ms - ((ts_ms % 5000) + 5000) % 5000) * 1000) AS bucket
    FROM pairs
), alive AS (
    SELECT *, date_trunc('hour', bucket) + CASE WHEN date_trunc('hour', bucket) = bucket
              THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END AS as_of
    FROM hits WHERE distance <= radius_km
)
SELECT as_of, poi_id, vehicleid, distance, vehicletype, timestamp, lat, lng FROM (
    SELECT as_of, poi_id, vehicle_id AS vehicleid, distance, vehicle_type AS vehicletype,
           bucket AS timestamp, lat, lng,
           row_number() OVER (PARTITION BY as_of, poi_id, vehicle_id ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM alive WHERE as_of < bucket + INTERVAL 120 SECOND
) WHERE rn = 1
