-- Cells with at least 20 events in a sliding 15-minute window, by centre.
WITH ${include:_rides},
windows AS (
  SELECT event_cell AS cell,
         make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + k * 300000000) AS window_end
  FROM ride_cells, (VALUES (1), (2), (3)) AS t(k)
),
counts AS (SELECT cell, window_end, count(*) AS cnt FROM windows GROUP BY cell, window_end HAVING count(*) >= 20)
SELECT CAST(-(74.05e0 - (cell % 250) * 0.0014e0 - 0.0007e0) AS FLOAT) AS lon,
       CAST(41.0e0 - ((cell - cell % 250) // 250) * 0.00125e0 - 0.000625e0 AS FLOAT) AS lat,
       window_end, cnt
FROM counts
