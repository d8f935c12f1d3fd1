-- Rows whose value is even.
SELECT * FROM keyed_values WHERE value % 2 = 0
