-- Top three products per sliding window of the typed log.
WITH counts AS (
  SELECT product_id, (CAST(floor(timestamp / 300) AS BIGINT) + k) * 300000 AS window_end, count(*) AS views
  FROM user_behavior, range(1, 13) r(k)
  WHERE behavior = 'pv' AND product_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT window_end, product_id, views,
         row_number() OVER (PARTITION BY window_end ORDER BY views DESC, product_id) AS rank
  FROM counts
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, product_id, views FROM ranked WHERE rank <= 3
