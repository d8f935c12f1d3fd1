-- Every cart and buy of a user in the same 10 s window.
WITH carts AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'cart' AND timestamp IS NOT NULL
), buys AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'buy' AND timestamp IS NOT NULL
)
SELECT c.user_id, c.seq AS cart_seq, b.seq AS buy_seq, c.product_id AS cart_product_id,
       b.product_id AS buy_product_id, make_timestamp((c.t // 10) * 10 * 1000000) AS window_start
FROM carts c JOIN buys b ON c.user_id = b.user_id AND c.t // 10 = b.t // 10
