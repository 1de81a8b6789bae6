-- Cleansed events per event cell per 15-minute window sliding by 5.
WITH ${include:_rides},
windows AS (
  SELECT event_cell AS cell,
         make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + k * 300000000) AS window_end
  FROM ride_cells, (VALUES (1), (2), (3)) AS t(k)
)
SELECT cell, window_end, count(*) AS cnt FROM windows GROUP BY cell, window_end
