-- Keyed sawtooth and sine points.
WITH ${include:_sawtooth}
SELECT 'sawtooth' AS key, ts, value FROM sawtooth
UNION ALL
SELECT 'sinewave' AS key, ts, sin(value * 2 * pi()) AS value FROM sawtooth
