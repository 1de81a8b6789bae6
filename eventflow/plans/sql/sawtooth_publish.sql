-- sawtoothWaves messages for the generated series.
WITH ${include:_sawtooth}
SELECT 'sawtoothWaves' AS topic,
       '(' || CAST(epoch_us(ts) // 1000 AS VARCHAR) || ',' || CAST(value AS VARCHAR) || ')' AS value
FROM sawtooth
