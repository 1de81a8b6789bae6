-- Every dashboard panel, from the stored waves and their 4-second sums.
WITH ${include:_sawtooth},
keyed AS (
  SELECT 'sawtooth' AS key, ts, value FROM sawtooth
  UNION ALL
  SELECT 'sinewave' AS key, ts, sin(value * 2 * pi()) AS value FROM sawtooth
),
current AS (
  SELECT 'sensors' AS measurement, key, ts, value FROM keyed
  UNION ALL
  SELECT 'sensors-summed', key, min(ts), sum(value) FROM keyed GROUP BY key, epoch_us(ts) // 4000000
),
${include:_panels}
