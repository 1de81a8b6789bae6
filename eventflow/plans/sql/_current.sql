current AS (
  SELECT measurement, key, ts,
         arg_max(value, (written_at, value)) AS value,
         max(written_at) AS written_at
  FROM series_points WHERE value IS NOT NULL
  GROUP BY measurement, key, ts
)
