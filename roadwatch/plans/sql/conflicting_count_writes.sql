-- Buckets written more than once to a count store with different counts.
SELECT target, routeid, vehicletype, batch_id, count(*) AS writes, min(totalcount) AS min_count,
       max(totalcount) AS max_count, make_timestamp(epoch_us(min(written_at))) AS first_written,
       make_timestamp(epoch_us(max(written_at))) AS last_written
FROM total_writes GROUP BY target, routeid, vehicletype, batch_id
HAVING count(DISTINCT totalcount) > 1
