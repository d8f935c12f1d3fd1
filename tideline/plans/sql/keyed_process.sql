-- Each negative value with the key's next other value at most 1000 places of seq later,
-- once seq has passed that place.
WITH v AS (SELECT DISTINCT key, seq, value FROM keyed_values WHERE value IS NOT NULL)
SELECT c.key, c.seq AS correction_seq, min(r.seq) AS reading_seq
FROM v c LEFT JOIN v r ON r.key = c.key AND r.value >= 0 AND r.seq > c.seq AND r.seq <= c.seq + 1000
WHERE c.value < 0 AND c.seq + 1000 <= (SELECT max(seq) FROM v)
GROUP BY c.key, c.seq
