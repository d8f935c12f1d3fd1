-- Cart-buy pairs of a user with cart time - 5 s <= buy time <= cart time + 5 s.
WITH carts AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'cart' AND timestamp IS NOT NULL
), buys AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'buy' AND timestamp IS NOT NULL
)
SELECT c.user_id, c.seq AS cart_seq, b.seq AS buy_seq, c.product_id AS cart_product_id,
       b.product_id AS buy_product_id, c.t AS cart_time, b.t AS buy_time
FROM carts c JOIN buys b ON c.user_id = b.user_id AND b.t BETWEEN c.t - 5 AND c.t + 5
