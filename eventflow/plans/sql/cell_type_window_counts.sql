-- Cleansed starts and ends per pickup cell per sliding window.
WITH ${include:_rides},
windows AS (
  SELECT pickup_cell AS cell, is_start,
         make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + k * 300000000) AS window_end
  FROM ride_cells, (VALUES (1), (2), (3)) AS t(k)
)
SELECT cell, is_start, window_end, count(*) AS cnt FROM windows GROUP BY cell, is_start, window_end
