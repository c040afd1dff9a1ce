-- The POI store's write history compacted to the last write per vehicle and fence.
SELECT vehicleid, poi_id, distance, vehicletype, make_timestamp(epoch_us(timestamp)) AS timestamp,
       lat, lng, batch_id, make_timestamp(epoch_us(written_at)) AS written_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicleid, poi_id
        ORDER BY written_at DESC, batch_id DESC, distance DESC, lat DESC, lng DESC) AS rn
    FROM poi_writes
) WHERE rn = 1
