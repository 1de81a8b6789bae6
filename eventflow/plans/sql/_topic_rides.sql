topic_lines AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM ride_topic
),
${include:_ride_parse(p=topic;source=topic_lines)},
topic_cells AS (
  SELECT *,
    CAST(CASE WHEN isnan(CAST(start_lon AS DOUBLE) + 74.05e0) THEN 0
              ELSE floor(greatest(least((CAST(start_lon AS DOUBLE) + 74.05e0) / 0.0014e0, 2147483647e0), -2147483648e0)) END AS BIGINT) AS px,
    CAST(CASE WHEN isnan(41.0e0 - CAST(start_lat AS DOUBLE)) THEN 0
              ELSE floor(greatest(least((41.0e0 - CAST(start_lat AS DOUBLE)) / 0.00125e0, 2147483647e0), -2147483648e0)) END AS BIGINT) AS py,
    CAST(CASE WHEN isnan(CAST(end_lon AS DOUBLE) + 74.05e0) THEN 0
              ELSE floor(greatest(least((CAST(end_lon AS DOUBLE) + 74.05e0) / 0.0014e0, 2147483647e0), -2147483648e0)) END AS BIGINT) AS dx_,
    CAST(CASE WHEN isnan(41.0e0 - CAST(end_lat AS DOUBLE)) THEN 0
              ELSE floor(greatest(least((41.0e0 - CAST(end_lat AS DOUBLE)) / 0.00125e0, 2147483647e0), -2147483648e0)) END AS BIGINT) AS dy_,
    CAST(((px + 250 * py + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS pickup_cell,
    CAST(((dx_ + 250 * dy_ + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS dropoff_cell
  FROM topic_events
)
