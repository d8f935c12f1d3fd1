-- Carts and buys paired one to one per (user, product) in seq order: a run
-- restarts wherever a row repeats the previous row's side, and rows at odd
-- offsets in a run pair with the row before them.
WITH r AS (
  SELECT user_id, product_id, seq, behavior,
         row_number() OVER w AS pos,
         lag(behavior) OVER w AS prev_side,
         lag(seq) OVER w AS prev_seq
  FROM user_behavior
  WHERE behavior IN ('cart', 'buy') AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, product_id ORDER BY seq)
), m AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = behavior THEN pos END)
            OVER (PARTITION BY user_id, product_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_start
  FROM r
)
SELECT user_id, product_id,
       CASE WHEN behavior = 'buy' THEN prev_seq ELSE seq END AS cart_seq,
       CASE WHEN behavior = 'buy' THEN seq ELSE prev_seq END AS buy_seq
FROM m WHERE (pos - run_start) % 2 = 1
