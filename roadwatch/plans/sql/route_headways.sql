-- Time between successive arrivals of vehicles of a route and type at each fence.
WITH parsed AS (
    SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS lat, CASE WHEN isfinite(lng0) THEN lng0 END AS lng
    FROM (SELECT DISTINCT seq, vehicle_id, vehicle_type, route_id, ts_ms,
            CASE WHEN regexp_full_match(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat0,
            CASE WHEN regexp_full_match(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lng0
          FROM sensor_readings)
), pairs AS (
    SELECT p.*, f.poi_id, f.radius_km, pow(sin(radians(poi_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(poi_lat)) * pow(sin(radians(poi_lng - lng) / 2), 2) AS a
    FROM parsed p
    JOIN points_of_interest f
      ON (f.poi_route IS NULL OR p.route_id = f.poi_route)
     AND (f.poi_type IS NULL OR contains(p.vehicle_type, f.poi_type))
    WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL
), hits AS (
    SELECT *, (ts_ms - ((ts_ms % 5000) + 5000) % 5000) // 1000 AS t
    FROM pairs WHERE 6371.0 * 2 * atan2(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END), sqrt(1 - CASE WHEN a > 1 THEN 1.0 ELSE a END)) <= radius_km
), arrivals AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY poi_id, vehicle_id ORDER BY ts_ms, seq) > 120, true) AS arrives FROM hits
), headways AS (
    SELECT poi_id, route_id, vehicle_type, t - lag(t) OVER (PARTITION BY poi_id, route_id, vehicle_type ORDER BY t) AS h FROM arrivals WHERE arrives
)
SELECT poi_id, route_id AS routeid, vehicle_type AS vehicletype, count(*) AS headways, avg(h) AS mean_headway_s,
    CASE WHEN sum(h) > 0 THEN sum(h * h) / (2.0 * sum(h)) END AS mean_wait_s
FROM headways WHERE h <= 3600 GROUP BY ALL
