-- The count stores' write history compacted to the last write per target, route, day and type.
SELECT target, routeid, vehicletype, totalcount, make_timestamp(epoch_us(timestamp)) AS timestamp,
       recorddate, batch_id, make_timestamp(epoch_us(written_at)) AS written_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY target, routeid, recorddate, vehicletype
        ORDER BY written_at DESC, batch_id DESC, totalcount DESC) AS rn
    FROM total_writes
) WHERE rn = 1
