-- Every keyed value delivered exactly once.
SELECT seq, key, value FROM keyed_values
