-- Events dropped by the box filter and which end lies outside.
WITH ${include:_rides},
judged AS (
  SELECT file_name, line_no, ride_id, is_start,
    coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0, false) AS s_in,
    coalesce(CAST(end_lon AS DOUBLE) BETWEEN -74.05e0 AND -73.7e0 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5e0 AND 41.0e0, false) AS e_in
  FROM ride_events
)
SELECT file_name, line_no, ride_id, is_start,
       CASE WHEN NOT s_in AND NOT e_in THEN 'both' WHEN NOT s_in THEN 'start' ELSE 'end' END AS outside
FROM judged WHERE NOT (s_in AND e_in)
