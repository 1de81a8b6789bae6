-- Ride events carried by more than one log line.
WITH ${include:_rides}
SELECT ride_id, is_start, count(*) AS copies, count(DISTINCT value) AS variants
FROM ride_events GROUP BY ride_id, is_start HAVING count(*) > 1
