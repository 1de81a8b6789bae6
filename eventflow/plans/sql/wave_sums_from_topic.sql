-- Sawtooth and sine sums per 4-second window from the decoded points.
WITH ${include:_points},
keyed AS (
  SELECT 'sawtooth' AS key, ts, value FROM points
  UNION ALL
  SELECT 'sinewave' AS key, ts, sin(value * 2 * pi()) AS value FROM points
)
SELECT key, min(ts) AS ts, sum(value) AS value
FROM keyed GROUP BY key, epoch_us(ts) // 4000000
