-- Points and their total per series and minute.
WITH ${include:_current}
SELECT measurement, key, date_trunc('minute', ts) AS minute, count(*) AS points, sum(value) AS total
FROM current GROUP BY ALL
