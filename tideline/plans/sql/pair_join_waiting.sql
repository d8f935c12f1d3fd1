-- Per (user, product), the cart or buy left waiting after all input.
WITH r AS (
  SELECT user_id, product_id, seq, behavior,
         row_number() OVER w AS pos, lag(behavior) OVER w AS prev_side
  FROM user_behavior
  WHERE behavior IN ('cart', 'buy') AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, product_id ORDER BY seq)
), m AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = behavior THEN pos END)
            OVER (PARTITION BY user_id, product_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_start,
         row_number() OVER (PARTITION BY user_id, product_id ORDER BY pos DESC) AS back
  FROM r
)
SELECT user_id, product_id, behavior AS side, seq FROM m WHERE back = 1 AND (pos - run_start) % 2 = 0
