-- Event, pickup and dropoff cells of every cleansed event.
WITH ${include:_rides}
SELECT file_name, line_no, ride_id, is_start, event_time, event_cell, pickup_cell, dropoff_cell FROM ride_cells
