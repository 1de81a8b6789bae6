-- Cells crossed by every cleansed trip, every move a single step.
WITH RECURSIVE ${include:_rides},
${include:_route_walk(symmetric=true)}
SELECT file_name, line_no, ride_id, step, CAST(x + 250 * y AS INTEGER) AS cell FROM walk
