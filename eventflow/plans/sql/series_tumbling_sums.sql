-- 4-second sums of every sensors series.
WITH ${include:_current}
SELECT key, min(ts) AS ts, sum(value) AS value, count(*) AS points
FROM current WHERE measurement = 'sensors'
GROUP BY key, epoch_us(ts) // 4000000
