-- The three products most often viewed within 5 s after each product by the same user.
WITH v AS (
  SELECT DISTINCT seq, user_id, product_id, timestamp AS t FROM user_behavior
  WHERE behavior = 'pv' AND product_id IS NOT NULL AND timestamp IS NOT NULL
), m AS (
  SELECT product_id, t, lead(product_id) OVER w AS next_product_id, lead(t) OVER w AS next_t
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)
), n AS (
  SELECT product_id, next_product_id, count(*) AS moves FROM m
  WHERE next_t - t <= 5 AND next_product_id <> product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product_id) AS rank,
       next_product_id, moves
FROM n QUALIFY rank <= 3
