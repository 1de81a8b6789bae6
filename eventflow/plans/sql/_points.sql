point_text AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM point_topic
),
point_split AS (
  SELECT *, strpos(txt, ',') AS c, strpos(txt, ')') AS p FROM point_text
),
point_parts AS (
  SELECT *,
    CASE WHEN c > 0 AND p > c THEN substring(txt, 2, c - 2) END AS ms_text,
    CASE WHEN c > 0 AND p > c THEN substring(txt, c + 1, p - c - 1) END AS v_text
  FROM point_split
),
points AS (
  SELECT "partition", "offset", "timestamp",
         make_timestamp(CAST(ms_text AS BIGINT) * 1000) AS ts,
         CASE WHEN v_text LIKE '%NaN' THEN CAST('NaN' AS DOUBLE) ELSE CAST(ltrim(v_text, '+') AS DOUBLE) END AS value
  FROM point_parts
  WHERE regexp_full_match(ms_text, '[+-]?[0-9]+') AND try_cast(ms_text AS BIGINT) IS NOT NULL
    AND abs(try_cast(ms_text AS BIGINT)) <= 9223372036854775
    AND regexp_full_match(v_text, '[+-]?(NaN|Infinity|([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)')
)
