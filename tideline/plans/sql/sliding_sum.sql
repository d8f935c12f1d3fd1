-- Revenue per title over 10 s windows starting every 5 s.
SELECT title, make_timestamp((epoch_us(create_time) // 5000000 - k) * 5000000) AS window_start,
       make_timestamp((epoch_us(create_time) // 5000000 - k) * 5000000 + 10000000) AS window_end,
       CAST(sum(money) AS BIGINT) AS revenue
FROM video_orders, range(0, 2) r(k) WHERE title IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
