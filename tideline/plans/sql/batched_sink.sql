-- All rows in seq order cut into full batches of two.
WITH r AS (
  SELECT seq, key, value, (row_number() OVER (ORDER BY seq) - 1) // 2 + 1 AS batch_no FROM keyed_values
)
SELECT batch_no, list({'seq': seq, 'key': key, 'value': value} ORDER BY seq) AS batch
FROM r GROUP BY batch_no HAVING count(*) = 2
