-- Users by their first day, and how many of them are active on each later day.
WITH d AS (SELECT DISTINCT user_id, timestamp // 86400 AS day FROM user_behavior WHERE timestamp IS NOT NULL),
f AS (SELECT user_id, min(day) AS first FROM d GROUP BY user_id)
SELECT first * 86400 AS cohort_day, day - first AS days_later,
       (SELECT count(*) FROM f g WHERE g.first = f.first) AS cohort_size, count(*) AS active_users
FROM d JOIN f USING (user_id) GROUP BY first, day
