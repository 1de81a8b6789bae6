-- Topic records that do not decode as ride lines, with the reason.
WITH ${include:_topic_rides},
reasons AS (
  SELECT t."partition", t."offset", t."timestamp", r.value,
         CASE WHEN r.value IS NULL THEN 'null' WHEN t.txt IS NULL THEN 'utf8' ELSE p.reason END AS reason
  FROM topic_lines t
  JOIN ride_topic r ON r."partition" = t."partition" AND r."offset" = t."offset"
  JOIN topic_parsed p ON p."partition" = t."partition" AND p."offset" = t."offset"
)
SELECT "partition", "offset", "timestamp", value, reason FROM reasons WHERE reason IS NOT NULL
