ride_lines AS (SELECT file_name, line_no, value, value AS txt FROM ride_log),
${include:_ride_parse(p=ride;source=ride_lines)},
ride_cleansed AS (
  SELECT * EXCLUDE (value) FROM ride_events
  WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0
    AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0
    AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0
),
ride_cells AS (
  SELECT *,
    CAST(floor((CAST(start_lon AS DOUBLE) + 74.05e0) / 0.0014e0) AS INTEGER)
      + 250 * CAST(floor((41.0e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0) AS INTEGER) AS pickup_cell,
    CAST(floor((CAST(end_lon AS DOUBLE) + 74.05e0) / 0.0014e0) AS INTEGER)
      + 250 * CAST(floor((41.0e0 - CAST(end_lat AS DOUBLE)) / 0.00125e0) AS INTEGER) AS dropoff_cell,
    CASE WHEN is_start THEN pickup_cell ELSE dropoff_cell END AS event_cell
  FROM ride_cleansed
),
ride_deltas AS (
  SELECT *,
    CAST(start_lat - end_lat AS DOUBLE) AS dy,
    CAST(start_lon - end_lon AS DOUBLE) AS dx0,
    cos(CAST(end_lat AS DOUBLE)) AS cos_lat
  FROM ride_cells
),
ride_features AS (
  SELECT *,
    110.25e0 * sqrt(dy * dy + (dx0 * cos_lat) * (dx0 * cos_lat)) AS distance_km,
    110.25e0 * sqrt(dy * dy + (dx0 * cos(radians(CAST(end_lat AS DOUBLE)))) * (dx0 * cos(radians(CAST(end_lat AS DOUBLE))))) AS distance_true_km,
    CAST(trunc(CASE WHEN dy = 0 AND dx0 = 0 THEN (CASE WHEN cos_lat < 0 THEN 180.0e0 ELSE 0.0e0 END)
                    ELSE atan2(dy, dx0 * cos_lat) * 57.29577951308232e0 END) AS INTEGER) + 179 AS direction,
    CAST(trunc(direction / 45.0e0) AS INTEGER) AS bucket,
    ((epoch_us(end_time) - epoch_us(start_time)) // 1000) / 60000.0e0 AS travel_minutes
  FROM ride_deltas
)
