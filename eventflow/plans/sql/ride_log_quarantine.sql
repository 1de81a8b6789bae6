-- Rejected ride log lines with the first rule each breaks.
WITH ${include:_rides}
SELECT file_name, line_no, value, reason FROM ride_parsed WHERE reason IS NOT NULL
