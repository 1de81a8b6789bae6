-- Cleansed events written back as log lines.
WITH ${include:_rides}
SELECT file_name, line_no,
       concat_ws(',', CAST(ride_id AS VARCHAR), CASE WHEN is_start THEN 'START' ELSE 'END' END,
                 strftime(CASE WHEN is_start THEN start_time ELSE end_time END, '%Y-%m-%d %H:%M:%S'),
                 strftime(CASE WHEN is_start THEN end_time ELSE start_time END, '%Y-%m-%d %H:%M:%S'),
                 ${include:_float_text(x=start_lon)}, ${include:_float_text(x=start_lat)}, ${include:_float_text(x=end_lon)}, ${include:_float_text(x=end_lat)},
                 CAST(passenger_cnt AS VARCHAR)) AS value
FROM ride_cleansed
