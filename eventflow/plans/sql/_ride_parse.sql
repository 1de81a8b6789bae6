${p}_split AS (
  SELECT *, string_split(regexp_replace(txt, ',+$$', ''), ',') AS f
  FROM ${source}
),
${p}_parsed AS (
  SELECT *,
    CASE
      WHEN f IS NULL OR len(f) <> 9 THEN 'field_count'
      WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL) THEN 'ride_id'
      WHEN f[2] NOT IN ('START', 'END') THEN 'event_type'
      WHEN NOT (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL
                AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'time'
      WHEN NOT ((f[5] = '' OR regexp_full_match(regexp_replace(f[5], '^\s+|\s+$$', '', 'g'), 'NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))
            AND (f[6] = '' OR regexp_full_match(regexp_replace(f[6], '^\s+|\s+$$', '', 'g'), 'NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))
            AND (f[7] = '' OR regexp_full_match(regexp_replace(f[7], '^\s+|\s+$$', '', 'g'), 'NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))
            AND (f[8] = '' OR regexp_full_match(regexp_replace(f[8], '^\s+|\s+$$', '', 'g'), 'NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'coordinate'
      WHEN NOT (regexp_full_match(f[9], '[+-]?[0-9]+') AND try_cast(f[9] AS SMALLINT) IS NOT NULL) THEN 'passenger_cnt'
    END AS reason
  FROM ${p}_split
),
${p}_events AS (
  SELECT * EXCLUDE (f, reason, txt),
    CAST(f[1] AS BIGINT) AS ride_id,
    f[2] = 'START' AS is_start,
    strptime(CASE WHEN f[2] = 'START' THEN f[3] ELSE f[4] END, '%Y-%m-%d %H:%M:%S') AS start_time,
    strptime(CASE WHEN f[2] = 'START' THEN f[4] ELSE f[3] END, '%Y-%m-%d %H:%M:%S') AS end_time,
    CASE WHEN f[5] = '' THEN CAST(0 AS FLOAT) ELSE CAST(regexp_replace(f[5], '^\s+|\s+$$', '', 'g') AS FLOAT) END AS start_lon,
    CASE WHEN f[6] = '' THEN CAST(0 AS FLOAT) ELSE CAST(regexp_replace(f[6], '^\s+|\s+$$', '', 'g') AS FLOAT) END AS start_lat,
    CASE WHEN f[7] = '' THEN CAST(0 AS FLOAT) ELSE CAST(regexp_replace(f[7], '^\s+|\s+$$', '', 'g') AS FLOAT) END AS end_lon,
    CASE WHEN f[8] = '' THEN CAST(0 AS FLOAT) ELSE CAST(regexp_replace(f[8], '^\s+|\s+$$', '', 'g') AS FLOAT) END AS end_lat,
    CAST(f[9] AS SMALLINT) AS passenger_cnt,
    strptime(f[3], '%Y-%m-%d %H:%M:%S') AS event_time
  FROM ${p}_parsed
  WHERE reason IS NULL
)
