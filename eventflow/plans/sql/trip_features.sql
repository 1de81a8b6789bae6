-- Distance, direction, bucket and minutes of every finished trip.
WITH ${include:_rides}
SELECT file_name, line_no, ride_id, dropoff_cell, distance_km, distance_true_km, direction, bucket, travel_minutes
FROM ride_features WHERE NOT is_start
