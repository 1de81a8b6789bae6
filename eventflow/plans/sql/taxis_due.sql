-- Rides predicted to end, and those that did, per dropoff cell and 15-minute window.
WITH ${include:_rides},
${include:_predictions},
rides AS (
  SELECT dropoff_cell, start_time, start_time + to_minutes(predicted_minutes) AS ends_at, 1 AS due
  FROM predictions WHERE predicted_minutes >= 0
  UNION ALL SELECT dropoff_cell, start_time, end_time, 0 FROM ride_cells WHERE NOT is_start
),
windows AS (
  SELECT *, make_timestamp((epoch_us(ends_at) // 300000000 - k) * 300000000) AS window_start
  FROM rides, (VALUES (0), (1), (2)) AS t(k)
)
SELECT dropoff_cell AS cell, window_start, CAST(sum(due) AS BIGINT) AS due, CAST(count(*) - sum(due) AS BIGINT) AS arrived
FROM windows WHERE epoch_us(start_time) < epoch_us(window_start) GROUP BY ALL
