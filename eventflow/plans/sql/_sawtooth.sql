extent AS (
  SELECT count(*) AS n, (epoch_us(min("timestamp")) // 1000000) * 1000 AS t0_ms FROM point_topic
),
sawtooth AS (
  SELECT make_timestamp((t0_ms + i * 100) * 1000) AS ts, CAST(i % 40 AS DOUBLE) / 40 AS value
  FROM extent, range(0, extent.n) AS r(i)
)
