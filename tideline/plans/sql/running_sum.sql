-- Each non-null value with its key's total so far in seq order.
SELECT seq, key, value,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM keyed_values WHERE value IS NOT NULL
