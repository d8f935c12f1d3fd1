-- Typed delivery records from raw lines that pass the checks.
WITH dl AS (
  SELECT seq, value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM delivery_lines
), deliveries AS (
  SELECT seq, CAST(f[1] AS BIGINT) AS order_id, f[2] AS time_stamp, f[3] AS address
  FROM dl
  WHERE value <> '' AND len(f) >= 3
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
)
SELECT seq, order_id, time_stamp, address FROM deliveries
