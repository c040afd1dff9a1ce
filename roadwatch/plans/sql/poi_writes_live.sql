-- Rows of the POI store alive at each whole UTC hour, each write living 120 s from its write time.
WITH w AS (
    SELECT *, make_timestamp(epoch_us(written_at)) AS w_at FROM poi_writes
), alive AS (
    SELECT *, CASE WHEN date_trunc('hour', w_at) = w_at THEN w_at
              ELSE date_trunc('hour', w_at) + INTERVAL 1 HOUR END AS as_of
    FROM w
)
SELECT as_of, vehicleid, poi_id, distance, vehicletype, make_timestamp(epoch_us(timestamp)) AS timestamp,
       lat, lng, batch_id, w_at AS written_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, vehicleid, poi_id
        ORDER BY w_at DESC, batch_id DESC, distance DESC, lat DESC, lng DESC) AS rn
    FROM alive WHERE as_of < w_at + INTERVAL 120 SECOND
) WHERE rn = 1
