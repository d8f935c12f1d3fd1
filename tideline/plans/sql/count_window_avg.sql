-- Mean of each consecutive three non-null values per key.
WITH r AS (
  SELECT key, value, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 + 1 AS group_no
  FROM keyed_values WHERE value IS NOT NULL
)
SELECT key, group_no, avg(value) AS avg FROM r GROUP BY key, group_no HAVING count(*) = 3
