-- Summed money per title and 5 s window, other fields from its first order.
SELECT title, make_timestamp(epoch_us(create_time) // 5000000 * 5000000) AS window_start,
       arg_min(trade_no, (epoch_us(create_time), trade_no)) AS trade_no,
       CAST(sum(money) AS BIGINT) AS money,
       arg_min(user_id, (epoch_us(create_time), trade_no)) AS user_id,
       make_timestamp(min(epoch_us(create_time))) AS create_time
FROM video_orders WHERE title IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
