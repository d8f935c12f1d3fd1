-- Total money of all orders per 10 s window.
SELECT make_timestamp(epoch_us(create_time) // 10000000 * 10000000) AS window_start,
       CAST(sum(money) AS BIGINT) AS total
FROM video_orders WHERE create_time IS NOT NULL GROUP BY ALL
