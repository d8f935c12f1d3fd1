-- Page views per category and calendar hour (UTC).
SELECT category_id, make_timestamp((timestamp // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((timestamp // 3600 + 1) * 3600 * 1000000) AS window_end, count(*) AS views
FROM user_behavior
WHERE behavior = 'pv' AND category_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
