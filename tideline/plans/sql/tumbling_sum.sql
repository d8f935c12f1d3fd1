-- Revenue per title and 5 s window.
SELECT title, make_timestamp(epoch_us(create_time) // 5000000 * 5000000) AS window_start,
       make_timestamp((epoch_us(create_time) // 5000000 + 1) * 5000000) AS window_end,
       CAST(sum(money) AS BIGINT) AS revenue
FROM video_orders WHERE title IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
