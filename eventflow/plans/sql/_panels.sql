matched AS (
  SELECT p.panel_id, p.tag_key, p.agg, p.interval_s, p.lookback_s, c.key, c.ts, c.value
  FROM current c JOIN panels p
    ON c.measurement = p.measurement AND (p.tag_key IS NULL OR c.key = p.tag_key)
),
now_ AS (SELECT panel_id, max(ts) AS now FROM matched GROUP BY panel_id),
ranged AS (
  SELECT m.*, n.now FROM matched m JOIN now_ n USING (panel_id)
  WHERE m.ts >= n.now - to_seconds(m.lookback_s) AND m.ts <= n.now
),
raw AS (SELECT panel_id, key AS series_key, ts AS bucket_start, value FROM ranged WHERE agg = 'raw'),
means AS (
  SELECT panel_id, epoch_us(ts) - epoch_us(ts) % (CAST(interval_s AS BIGINT) * 1000000) AS b, avg(value) AS value
  FROM ranged WHERE agg = 'mean' GROUP BY panel_id, b
),
grid AS (
  SELECT p.panel_id, p.tag_key, i AS b
  FROM panels p JOIN now_ n USING (panel_id),
       range(epoch_us(n.now - to_seconds(p.lookback_s)) - epoch_us(n.now - to_seconds(p.lookback_s)) % (CAST(p.interval_s AS BIGINT) * 1000000),
             epoch_us(n.now) - epoch_us(n.now) % (CAST(p.interval_s AS BIGINT) * 1000000) + 1,
             CAST(p.interval_s AS BIGINT) * 1000000) AS r(i)
  WHERE p.agg = 'mean'
)
SELECT g.panel_id, g.tag_key AS series_key, make_timestamp(g.b) AS bucket_start, m.value
FROM grid g LEFT JOIN means m USING (panel_id, b)
UNION ALL
SELECT panel_id, series_key, bucket_start, value FROM raw
