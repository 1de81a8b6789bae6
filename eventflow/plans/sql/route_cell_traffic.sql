-- Distinct rides whose route crosses each cell.
WITH RECURSIVE ${include:_rides},
${include:_route_walk(symmetric=false)}
SELECT CAST(x + 250 * y AS INTEGER) AS cell, count(DISTINCT ride_id) AS rides FROM walk GROUP BY 1
