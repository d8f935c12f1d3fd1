-- Carts and buys pair as in the pair join; each paired buy counts once on the
-- UTC day of its time.
WITH r AS (
  SELECT *, row_number() OVER w AS pos, lag(behavior) OVER w AS prev_side,
         lag(seq) OVER w AS prev_seq, lag(timestamp) OVER w AS prev_time
  FROM user_behavior
  WHERE behavior IN ('cart', 'buy') AND product_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, product_id ORDER BY seq)
), m AS (
  SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = behavior THEN pos END)
            OVER (PARTITION BY user_id, product_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_start
  FROM r
), bought AS (
  SELECT DISTINCT user_id, product_id,
         CASE WHEN behavior = 'buy' THEN seq ELSE prev_seq END AS buy_seq,
         CASE WHEN behavior = 'buy' THEN timestamp ELSE prev_time END AS t
  FROM m WHERE (pos - run_start) % 2 = 1
)
SELECT user_id, t - ((t % 86400) + 86400) % 86400 AS day_start, product_id, count(*) AS purchases
FROM bought WHERE t IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
