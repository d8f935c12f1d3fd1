-- Per word, the running count at every third occurrence.
WITH toks AS (
  SELECT seq, feed, value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM word_lines
), tokens AS (
  SELECT seq, feed, value, unnest(generate_series(0, len(f) - 1)) AS position, unnest(f) AS token FROM toks
), n AS (
  SELECT token AS word, row_number() OVER (PARTITION BY token ORDER BY seq, position) AS count FROM tokens
)
SELECT word, count FROM n WHERE count % 3 = 0
