-- Word counts per 10-second window of arrival time.
WITH ${include:_tokens}
SELECT word, make_timestamp((epoch_us(arrival_time) // 10000000) * 10000000 + 10000000) AS window_end, count(*) AS cnt
FROM tokens GROUP BY word, window_end
