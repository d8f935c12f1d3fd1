-- Each order with the buyer's spend so far (by time, then trade number).
SELECT trade_no, user_id, make_timestamp(epoch_us(create_time)) AS create_time, money,
       CAST(sum(money) OVER (PARTITION BY user_id ORDER BY create_time, trade_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS spent
FROM video_orders WHERE create_time IS NOT NULL
