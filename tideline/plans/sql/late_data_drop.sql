-- Rows kept and dropped per 10 s window under a 10 s watermark read in seq order.
WITH marked AS (
  SELECT timestamp, (timestamp // 10) * 10 AS ws,
         max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior WHERE timestamp IS NOT NULL
)
SELECT make_timestamp(ws * 1000000) AS window_start,
       count(*) FILTER (WHERE m IS NULL OR ws + 10 > m - 10) AS kept,
       count(*) FILTER (WHERE ws + 10 <= m - 10) AS dropped
FROM marked GROUP BY ws
