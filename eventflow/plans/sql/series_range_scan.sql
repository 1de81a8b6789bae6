-- The last minute of every sensors series.
WITH ${include:_current},
s AS (SELECT key, ts, value FROM current WHERE measurement = 'sensors'),
latest AS (SELECT max(ts) AS hi FROM s)
SELECT key, ts, value FROM s, latest
WHERE ts >= hi - INTERVAL 60 SECOND AND ts <= hi
