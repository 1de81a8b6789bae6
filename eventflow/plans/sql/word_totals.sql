-- Occurrences and lines per word.
WITH numbered AS (SELECT row_number() OVER () AS line_id, value FROM text_lines),
toks AS (
  SELECT line_id, unnest(list_filter(
           regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^a-z0-9_]+'),
           lambda w: w <> '')) AS word
  FROM numbered
)
SELECT word, count(*) AS cnt, count(DISTINCT line_id) AS lines FROM toks GROUP BY word
