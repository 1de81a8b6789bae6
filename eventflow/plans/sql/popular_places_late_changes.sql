-- Popular places with events that arrive 60 s or more after their window's end.
WITH ${include:_rides},
lines AS (SELECT file_name, line_no, max(event_time) AS t FROM ride_events GROUP BY file_name, line_no),
seen AS (
  SELECT file_name, line_no,
         max(t) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM lines
),
windows AS (
  SELECT event_cell AS cell, latest,
         make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + k * 300000000) AS window_end
  FROM ride_cells JOIN seen USING (file_name, line_no), (VALUES (1), (2), (3)) AS t(k)
),
counts AS (
  SELECT cell, window_end, count(*) AS cnt,
         count(*) FILTER (latest IS NULL OR latest < window_end + INTERVAL 60 SECOND) AS on_time
  FROM windows GROUP BY cell, window_end
)
SELECT CAST(-(74.05e0 - (cell % 250) * 0.0014e0 - 0.0007e0) AS FLOAT) AS lon,
       CAST(41.0e0 - ((cell - cell % 250) // 250) * 0.00125e0 - 0.000625e0 AS FLOAT) AS lat,
       window_end, on_time, cnt
FROM counts WHERE cnt >= 20 AND on_time < cnt
