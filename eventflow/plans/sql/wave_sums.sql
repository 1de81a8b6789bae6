-- 4-second sums of the keyed sawtooth and sine.
WITH ${include:_sawtooth},
keyed AS (
  SELECT 'sawtooth' AS key, ts, value FROM sawtooth
  UNION ALL
  SELECT 'sinewave' AS key, ts, sin(value * 2 * pi()) AS value FROM sawtooth
)
SELECT key, min(ts) AS ts, sum(value) AS value FROM keyed GROUP BY key, epoch_us(ts) // 4000000
