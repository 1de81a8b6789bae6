-- Rides started, and the most under way at one instant, per hour.
WITH ${include:_rides},
rides AS (
  SELECT arg_min(start_time, (file_name, line_no)) AS s, arg_min(end_time, (file_name, line_no)) AS e
  FROM ride_cleansed GROUP BY ride_id HAVING e > s
),
hours AS (SELECT date_trunc('hour', s) AS hour FROM rides UNION SELECT date_trunc('hour', e) FROM rides),
instants AS (SELECT s AS t FROM rides UNION SELECT hour FROM hours),
levels AS (SELECT t, count(s) AS n FROM instants LEFT JOIN rides ON s <= t AND e > t GROUP BY t),
starts AS (SELECT date_trunc('hour', s) AS hour, count(*) AS started FROM rides GROUP BY 1),
peaks AS (SELECT date_trunc('hour', t) AS hour, max(n) AS peak FROM levels GROUP BY 1)
SELECT hour, coalesce(started, 0) AS started, peak FROM hours JOIN peaks USING (hour) LEFT JOIN starts USING (hour)
