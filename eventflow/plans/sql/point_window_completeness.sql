-- Points, distinct times, missing slots and repeats per partition and window.
WITH ${include:_points}
SELECT "partition", make_timestamp((epoch_us(ts) // 4000000) * 4000000) AS window_start,
       count(*) AS points, count(DISTINCT ts) AS distinct_ts,
       40 - count(DISTINCT ts) AS missing, count(*) - count(DISTINCT ts) AS repeats
FROM points GROUP BY "partition", epoch_us(ts) // 4000000
