-- Stored points and last write per measurement and date.
WITH ${include:_current}
SELECT measurement, CAST(ts AS DATE) AS date, count(*) AS points, max(written_at) AS last_written
FROM current GROUP BY ALL
