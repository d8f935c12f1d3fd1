-- One row per comma-separated token, trailing empty tokens dropped.
WITH toks AS (
  SELECT seq, feed, value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM word_lines
), tokens AS (
  SELECT seq, feed, value, unnest(generate_series(0, len(f) - 1)) AS position, unnest(f) AS token FROM toks
)
SELECT seq, CAST(position AS INTEGER) AS position, token FROM tokens
