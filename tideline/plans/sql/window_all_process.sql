-- Each 10 s window's amounts, sorted, and their sum.
SELECT make_timestamp(epoch_us(create_time) // 10000000 * 10000000) AS window_start,
       list_sort(list(money)) AS amounts, CAST(sum(money) AS BIGINT) AS total
FROM video_orders WHERE create_time IS NOT NULL GROUP BY ALL
