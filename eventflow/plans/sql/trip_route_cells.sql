-- Cells crossed by every cleansed trip, by the default stepping rule.
WITH RECURSIVE ${include:_rides},
${include:_route_walk(symmetric=false)}
SELECT file_name, line_no, ride_id, step, CAST(x + 250 * y AS INTEGER) AS cell FROM walk
