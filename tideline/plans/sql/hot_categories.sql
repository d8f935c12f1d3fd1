-- Three most viewed categories per calendar hour, ties by smaller category id.
WITH hourly AS (
  SELECT category_id, make_timestamp((timestamp // 3600) * 3600 * 1000000) AS window_start, count(*) AS views
  FROM user_behavior
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, category_id) AS rank FROM hourly
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, category_id, views FROM ranked WHERE rank <= 3
