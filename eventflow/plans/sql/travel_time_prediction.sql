-- Online prediction of every start from trips that ended before it.
WITH ${include:_rides},
${include:_predictions}
SELECT ride_id, predicted_minutes FROM predictions
