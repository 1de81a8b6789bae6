-- Points written more than once.
SELECT measurement, key, ts, count(*) AS writes, count(DISTINCT value) AS distinct_values,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM series_points WHERE value IS NOT NULL
GROUP BY measurement, key, ts HAVING count(*) > 1
