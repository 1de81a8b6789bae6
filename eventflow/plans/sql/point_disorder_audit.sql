-- Points behind the largest time seen earlier in their partition.
WITH ${include:_points},
seen AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM points
)
SELECT "partition", "offset", ts, (epoch_us(seen) - epoch_us(ts)) // 1000 AS behind_ms
FROM seen WHERE ts < seen
