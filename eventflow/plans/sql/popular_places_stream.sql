-- Popular places whose window ended 60 s or more before the latest event.
WITH ${include:_rides}
SELECT * FROM (
${include:popular_places}
) WHERE window_end <= (SELECT max(event_time) FROM ride_events) - INTERVAL 60 SECOND
