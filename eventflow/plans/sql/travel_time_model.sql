-- Regression through the origin per dropoff cell and bucket.
WITH ${include:_rides}
SELECT dropoff_cell AS cell, bucket, count(*) AS n,
       sum(distance_km * distance_km) AS sxx,
       sum(distance_km * travel_minutes) AS sxy,
       CASE WHEN count(*) >= 2 AND sum(distance_km * distance_km) <> 0
            THEN sum(distance_km * travel_minutes) / sum(distance_km * distance_km) END AS slope
FROM ride_features WHERE NOT is_start GROUP BY dropoff_cell, bucket
