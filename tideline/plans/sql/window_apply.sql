-- Per user and 10 s window: rows and distinct non-null products.
SELECT user_id, make_timestamp(timestamp // 10 * 10 * 1000000) AS window_start,
       make_timestamp((timestamp // 10 + 1) * 10 * 1000000) AS window_end,
       count(*) AS events, count(DISTINCT product_id) AS products
FROM user_behavior WHERE timestamp IS NOT NULL GROUP BY ALL
