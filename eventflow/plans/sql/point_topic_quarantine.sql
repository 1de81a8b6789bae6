-- Point-topic records that do not decode.
WITH ${include:_points}
SELECT t."partition", t."offset", t."timestamp", t.value
FROM point_topic t ANTI JOIN points p ON p."partition" = t."partition" AND p."offset" = t."offset"
