-- Points of every decodable point-topic record.
WITH ${include:_points}
SELECT "partition", "offset", "timestamp", ts, value FROM points
