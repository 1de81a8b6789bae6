-- Messages per day of cleansed events, with offsets that go on from day to day.
WITH ${include:_rides},
days AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS messages FROM ride_cleansed GROUP BY 1)
SELECT event_date, messages, CAST(sum(messages) OVER w - messages AS BIGINT) AS first_offset,
       CAST(sum(messages) OVER w - 1 AS BIGINT) AS last_offset
FROM days WINDOW w AS (ORDER BY event_date)
