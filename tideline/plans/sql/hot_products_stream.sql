-- Hot products where a line counts only in windows ending after the largest
-- earlier accepted time minus 10 s.
WITH lines AS (
  SELECT line_id, file_name, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM behavior_lines
), checked AS (
  SELECT *,
         CASE WHEN value = '' THEN 'blank'
              WHEN len(f) < 5 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
                    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
                    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL
                    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND try_cast(f[5] AS BIGINT) IS NOT NULL)
                   THEN 'bad_number' END AS reason
  FROM lines
), accepted AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS product_id,
         CAST(f[3] AS BIGINT) AS category_id, f[4] AS behavior, CAST(f[5] AS BIGINT) AS timestamp
  FROM checked WHERE reason IS NULL
), marked AS (
  SELECT *, max(timestamp) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM accepted
), counts AS (
  SELECT product_id, (CAST(floor(timestamp / 300) AS BIGINT) + k) * 300000 AS window_end,
         count(*) AS views
  FROM marked, range(1, 13) r(k)
  WHERE behavior = 'pv'
    AND (m IS NULL OR (CAST(floor(timestamp / 300) AS BIGINT) + k) * 300 > m - 10)
  GROUP BY ALL
), ranked AS (
  SELECT window_end, product_id, views,
         row_number() OVER (PARTITION BY window_end ORDER BY views DESC, product_id) AS rank
  FROM counts
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, product_id, views FROM ranked WHERE rank <= 3
