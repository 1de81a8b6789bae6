-- Centre and event count of every cell holding cleansed events.
WITH ${include:_rides}
SELECT event_cell AS cell,
       CAST(-(74.05e0 - (event_cell % 250) * 0.0014e0 - 0.0007e0) AS FLOAT) AS lon,
       CAST(41.0e0 - ((event_cell - event_cell % 250) // 250) * 0.00125e0 - 0.000625e0 AS FLOAT) AS lat,
       count(*) AS events
FROM ride_cells GROUP BY event_cell
