-- Typed order items from raw lines that pass the checks.
WITH il AS (
  SELECT seq, value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM item_lines
), items AS (
  SELECT seq, CAST(f[1] AS BIGINT) AS order_id, f[2] AS product_name,
         CAST(regexp_extract(f[3], '^[\x00-\x20]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS DOUBLE) AS price
  FROM il
  WHERE value <> '' AND len(f) >= 3
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')
)
SELECT seq, order_id, product_name, price FROM items
