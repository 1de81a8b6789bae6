-- Sawtooth and sine sums of the windows that the latest decoded point has passed.
WITH ${include:_points},
keyed AS (
  SELECT 'sawtooth' AS key, ts, value, epoch_us(ts) // 4000000 AS w FROM points
  UNION ALL
  SELECT 'sinewave', ts, sin(value * 2 * pi()), epoch_us(ts) // 4000000 FROM points
)
SELECT key, min(ts) AS ts, sum(value) AS value FROM keyed
WHERE (w + 1) * 4000000 <= (SELECT epoch_us(max(ts)) FROM points)
GROUP BY key, w
