-- Per key, the sum of its non-null values (keys with only nulls give no row).
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM keyed_values WHERE value IS NOT NULL GROUP BY key
