-- Typed events of every valid ride log line.
WITH ${include:_rides}
SELECT file_name, line_no, ride_id, is_start, start_time, end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, event_time
FROM ride_events
