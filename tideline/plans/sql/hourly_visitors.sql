WITH visits AS (
  SELECT user_id, timestamp - ((timestamp % 3600) + 3600) % 3600 AS hour_start, count(*) AS views
  FROM user_behavior WHERE behavior = 'pv' AND timestamp IS NOT NULL GROUP BY 1, 2
), marked AS (
  SELECT *, hour_start = min(hour_start) OVER (PARTITION BY user_id) AS is_new FROM visits
)
SELECT hour_start, CAST(sum(views) AS BIGINT) AS views, count(*) AS visitors, count(*) FILTER (is_new) AS new_visitors
FROM marked GROUP BY hour_start
