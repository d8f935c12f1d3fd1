-- Cart-buy pairs once per shared 10 s window starting every 5 s.
WITH carts AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'cart' AND timestamp IS NOT NULL
), buys AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'buy' AND timestamp IS NOT NULL
), cw AS (
  SELECT *, (t // 5 - k) * 5 AS ws FROM carts, range(0, 2) r(k)
), bw AS (
  SELECT *, (t // 5 - k) * 5 AS ws FROM buys, range(0, 2) r(k)
)
SELECT c.user_id, c.seq AS cart_seq, b.seq AS buy_seq, c.product_id AS cart_product_id,
       b.product_id AS buy_product_id, make_timestamp(c.ws * 1000000) AS window_start
FROM cw c JOIN bw b ON c.user_id = b.user_id AND c.ws = b.ws
