-- Cart-buy pairs in one session of carts and buys together, 10 s gap.
WITH carts AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'cart' AND timestamp IS NOT NULL
), buys AS (
  SELECT user_id, seq, product_id, timestamp AS t FROM user_behavior WHERE behavior = 'buy' AND timestamp IS NOT NULL
), pts AS (
  SELECT DISTINCT user_id, t FROM (SELECT user_id, t FROM carts UNION ALL SELECT user_id, t FROM buys)
), flagged AS (
  SELECT user_id, t, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 10 THEN NULL ELSE t END AS st FROM pts
), sess AS (
  SELECT user_id, t, max(st) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS ss FROM flagged
)
SELECT c.user_id, c.seq AS cart_seq, b.seq AS buy_seq, c.product_id AS cart_product_id,
       b.product_id AS buy_product_id, make_timestamp(sc.ss * 1000000) AS session_start
FROM carts c JOIN sess sc ON c.user_id = sc.user_id AND c.t = sc.t
JOIN buys b ON b.user_id = c.user_id
JOIN sess sb ON b.user_id = sb.user_id AND b.t = sb.t AND sb.ss = sc.ss
