tokens AS (
  SELECT arrival_time, unnest(list_filter(
           regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^a-z0-9_]+'),
           lambda w: w <> '')) AS word
  FROM text_lines
)
