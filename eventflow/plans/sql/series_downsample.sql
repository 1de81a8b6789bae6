-- 1-second means of sensors/sawtooth over its extent, empty buckets null.
WITH ${include:_current},
s AS (SELECT ts, value FROM current WHERE measurement = 'sensors' AND key = 'sawtooth'),
b AS (SELECT epoch_us(min(ts)) // 1000000 AS lo, epoch_us(max(ts)) // 1000000 AS hi FROM s),
buckets AS (SELECT make_timestamp(i * 1000000) AS bucket_start FROM b, range(b.lo, b.hi + 1) AS r(i)),
means AS (SELECT make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS bucket_start, avg(value) AS mean FROM s GROUP BY 1)
SELECT bucket_start, mean FROM buckets LEFT JOIN means USING (bucket_start)
