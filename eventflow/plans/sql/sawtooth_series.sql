-- A sawtooth with one point per topic record from the first publish second.
WITH ${include:_sawtooth}
SELECT ts, value FROM sawtooth
