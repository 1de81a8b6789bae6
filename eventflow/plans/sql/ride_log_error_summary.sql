-- Line counts per validation outcome.
WITH ${include:_rides}
SELECT coalesce(reason, 'ok') AS reason, count(*) AS lines FROM ride_parsed GROUP BY 1
