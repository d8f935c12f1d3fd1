-- Mean order amount per title and hour.
SELECT title, make_timestamp(epoch_us(create_time) // 3600000000 * 3600000000) AS window_start,
       avg(money) AS avg_money
FROM video_orders WHERE title IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
