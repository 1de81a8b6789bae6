running AS (
  SELECT ride_id, is_start, start_time, dropoff_cell, distance_km AS x,
    sum(CASE WHEN is_start THEN 0 ELSE 1 END) OVER w AS n,
    sum(CASE WHEN is_start THEN 0.0e0 ELSE distance_km * distance_km END) OVER w AS sxx,
    sum(CASE WHEN is_start THEN 0.0e0 ELSE distance_km * travel_minutes END) OVER w AS sxy
  FROM ride_features
  WINDOW w AS (PARTITION BY dropoff_cell, bucket ORDER BY event_time, is_start, ride_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
predictions AS (
  SELECT ride_id, start_time, dropoff_cell,
         CASE WHEN n < 2 OR sxx = 0 THEN -1
              WHEN sxy / sxx * x >= 2147483647 THEN 2147483647
              WHEN sxy / sxx * x <= -2147483648 THEN -2147483648
              ELSE CAST(trunc(sxy / sxx * x) AS INTEGER) END AS predicted_minutes
  FROM running WHERE is_start
)
