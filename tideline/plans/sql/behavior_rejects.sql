-- Raw behaviour lines that ingestion rejects, with the first failing rule.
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
)
SELECT line_id, file_name, value, reason FROM checked WHERE reason IS NOT NULL
