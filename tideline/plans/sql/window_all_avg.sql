-- Order count and mean amount per 5 s window.
SELECT make_timestamp(epoch_us(create_time) // 5000000 * 5000000) AS window_start,
       count(*) AS orders, avg(money) AS avg_money
FROM video_orders WHERE create_time IS NOT NULL GROUP BY ALL
