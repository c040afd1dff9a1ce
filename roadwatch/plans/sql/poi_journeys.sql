-- Journeys of vehicles from fences they leave to fences they enter within an hour.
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
), stops AS (
    SELECT vehicle_id, epoch(bucket)::BIGINT AS t, list(DISTINCT poi_id) AS places
    FROM hits WHERE distance <= radius_km GROUP BY vehicle_id, bucket
), moves AS (
    SELECT *, t - lag(t) OVER w AS took, lag(places) OVER w AS previous
    FROM stops WINDOW w AS (PARTITION BY vehicle_id ORDER BY t)
), journeys AS (
    SELECT vehicle_id, took, from_poi, unnest(list_filter(places, lambda x: NOT list_contains(previous, x))) AS to_poi
    FROM (SELECT *, unnest(list_filter(previous, lambda x: NOT list_contains(places, x))) AS from_poi FROM moves WHERE took <= 3600)
)
SELECT from_poi, to_poi, count(*) AS journeys, count(DISTINCT vehicle_id) AS vehicles, avg(took) AS mean_s, min(took) AS shortest_s
FROM journeys GROUP BY from_poi, to_poi
