-- Typed ride events of every decodable topic record.
WITH ${include:_topic_rides}
SELECT "partition", "offset", "timestamp", ride_id, is_start, start_time, end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, event_time
FROM topic_events
