-- Views, carts, favourites and buys per product and hour, and buys per view.
SELECT product_id, make_timestamp(timestamp // 3600 * 3600 * 1000000) AS window_start,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buys_per_view
FROM user_behavior
WHERE product_id IS NOT NULL AND timestamp IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY ALL
