-- START/END counts, agreement and completeness per ride.
WITH ${include:_rides}
SELECT ride_id,
       count(*) FILTER (WHERE is_start) AS start_events,
       count(*) FILTER (WHERE NOT is_start) AS end_events,
       count(DISTINCT (start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt)) = 1 AS agree,
       count(*) FILTER (WHERE is_start) >= 1 AND count(*) FILTER (WHERE NOT is_start) >= 1 AS complete
FROM ride_events GROUP BY ride_id
