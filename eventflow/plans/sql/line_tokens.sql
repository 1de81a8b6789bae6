-- One row per word occurrence.
WITH ${include:_tokens}
SELECT arrival_time, word FROM tokens
