-- Per user and 10 s window, carted and bought product ids in seq order.
WITH carts AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'cart' AND timestamp IS NOT NULL
), buys AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'buy' AND timestamp IS NOT NULL
), tagged AS (
  SELECT user_id, t // 10 * 10 AS ws, 0 AS side, seq, product_id FROM carts
  UNION ALL
  SELECT user_id, t // 10 * 10, 1, seq, product_id FROM buys
)
SELECT user_id, make_timestamp(ws * 1000000) AS window_start,
       coalesce(list(product_id ORDER BY seq) FILTER (WHERE side = 0), []) AS cart_products,
       coalesce(list(product_id ORDER BY seq) FILTER (WHERE side = 1), []) AS buy_products
FROM tagged GROUP BY user_id, ws
