-- Word counts over lines of both feeds that contain 'had' and no line terminator.
WITH toks AS (
  SELECT seq, feed, value,
         CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM word_lines
), tokens AS (
  SELECT seq, feed, value, unnest(generate_series(0, len(f) - 1)) AS position, unnest(f) AS token FROM toks
)
SELECT token AS word, count(*) AS count FROM tokens
WHERE feed IN ('feed_a', 'feed_b') AND contains(value, 'had')
  AND NOT regexp_matches(value, '[\n\r\x{85}\x{2028}\x{2029}]')
GROUP BY token
