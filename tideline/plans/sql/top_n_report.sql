-- One report text per window of the typed log's top-three ranking.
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
SELECT window_end,
       repeat('=', 40) || chr(10) || '窗口结束时间：'
       || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No.' || rank || ' 商品ID：' || product_id || ' 浏览量：' || views || chr(10), '' ORDER BY rank)
       || repeat('=', 40) || chr(10) AS report
FROM ranked WHERE rank <= 3
GROUP BY window_end
