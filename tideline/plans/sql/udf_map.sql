-- Lines with two or more tokens, keyed by their first token, with the token count.
WITH toks AS (
  SELECT seq, feed, value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM word_lines
)
SELECT seq, split_part(value, ',', 1) AS key, CAST(len(f) AS BIGINT) AS tokens FROM toks WHERE len(f) >= 2
