-- Events more than 60 s behind the latest event time on an earlier line.
WITH ${include:_rides},
per_line AS (
  SELECT file_name, line_no, max(event_time) AS line_max FROM ride_events GROUP BY 1, 2
),
seen AS (
  SELECT file_name, line_no,
         max(line_max) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM per_line
)
SELECT e.file_name, e.line_no, e.ride_id, e.is_start, e.event_time,
       (epoch_us(s.seen) - epoch_us(e.event_time)) // 1000000 AS lateness_s
FROM ride_events e JOIN seen s USING (file_name, line_no)
WHERE (epoch_us(s.seen) - epoch_us(e.event_time)) // 1000000 > 60
