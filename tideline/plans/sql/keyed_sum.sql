-- Total of non-null values per key.
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM keyed_values GROUP BY key
