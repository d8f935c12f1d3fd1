-- Page views per product and 1 h window sliding every 5 min; window end in ms.
SELECT product_id, (CAST(floor(timestamp / 300) AS BIGINT) + k) * 300000 AS window_end, count(*) AS views
FROM user_behavior, range(1, 13) r(k)
WHERE behavior = 'pv' AND product_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
