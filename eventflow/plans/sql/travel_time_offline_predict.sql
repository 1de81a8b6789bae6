-- Every start scored against the model fitted on all finished trips.
WITH ${include:_rides},
model AS (
  SELECT dropoff_cell, bucket,
         CASE WHEN count(*) >= 2 AND sum(distance_km * distance_km) <> 0
              THEN sum(distance_km * travel_minutes) / sum(distance_km * distance_km) END AS slope
  FROM ride_features WHERE NOT is_start GROUP BY dropoff_cell, bucket
)
SELECT f.file_name, f.line_no, f.ride_id,
       CASE WHEN m.slope IS NULL THEN -1
            WHEN m.slope * f.distance_km >= 2147483647 THEN 2147483647
            WHEN m.slope * f.distance_km <= -2147483648 THEN -2147483648
            ELSE CAST(trunc(m.slope * f.distance_km) AS INTEGER) END AS predicted_minutes
FROM ride_features f LEFT JOIN model m USING (dropoff_cell, bucket)
WHERE f.is_start
