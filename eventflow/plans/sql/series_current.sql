-- Points the store holds: the latest non-null write per point.
WITH ${include:_current}
SELECT measurement, key, ts, value, written_at FROM current
