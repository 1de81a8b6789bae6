route_ends AS (
  SELECT file_name, line_no, ride_id,
    CAST(floor((CAST(start_lon AS DOUBLE) + 74.05e0) / 0.0014e0) AS BIGINT) AS sx,
    CAST(floor((41.0e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0) AS BIGINT) AS sy,
    CAST(floor((CAST(end_lon AS DOUBLE) + 74.05e0) / 0.0014e0) AS BIGINT) AS ex,
    CAST(floor((41.0e0 - CAST(end_lat AS DOUBLE)) / 0.00125e0) AS BIGINT) AS ey
  FROM ride_cleansed WHERE is_start
),
route_start AS (
  SELECT file_name, line_no, ride_id,
    CASE WHEN sx <= ex THEN sx ELSE ex END AS x0, CASE WHEN sx <= ex THEN sy ELSE ey END AS y0,
    CASE WHEN sx <= ex THEN ex ELSE sx END AS x1, CASE WHEN sx <= ex THEN ey ELSE sy END AS y1
  FROM route_ends
),
walk AS (
  SELECT file_name, line_no, ride_id, x0, y0, x1, y1,
         (y1 - y0) / (x1 - x0 + 1e-8) AS slope, 0 AS step, x0 AS x, y0 AS y
  FROM route_start
  UNION ALL
  SELECT file_name, line_no, ride_id, x0, y0, x1, y1, slope, step + 1,
    CASE WHEN slope > 0 THEN (CASE WHEN near OR v < y THEN x + 1 ELSE x END)
         WHEN ${symmetric} THEN (CASE WHEN near OR v > y THEN x + 1 ELSE x END)
         ELSE (CASE WHEN v > (CASE WHEN near THEN y - 1 ELSE y END)
                    THEN (CASE WHEN near THEN x + 1 ELSE x END) + 1
                    ELSE (CASE WHEN near THEN x + 1 ELSE x END) END) END,
    CASE WHEN slope > 0 THEN (CASE WHEN near OR NOT (v < y) THEN y + 1 ELSE y END)
         WHEN ${symmetric} THEN (CASE WHEN near OR NOT (v > y) THEN y - 1 ELSE y END)
         ELSE (CASE WHEN v > (CASE WHEN near THEN y - 1 ELSE y END)
                    THEN (CASE WHEN near THEN y - 1 ELSE y END)
                    ELSE (CASE WHEN near THEN y - 1 ELSE y END) - 1 END) END
  FROM (
    SELECT *, abs(v - y) < 0.05 AS near
    FROM (
      SELECT *, (x - x0 + 0.5) * slope + y0 + CASE WHEN slope > 0 THEN -0.5 ELSE 0.5 END AS v
      FROM walk
      WHERE x < x1 OR y <> y1
    )
  )
)
