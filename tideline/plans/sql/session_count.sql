-- Events per user session with a 5 s inactivity gap, over each user's distinct times.
WITH pts AS (
  SELECT user_id, timestamp, count(*) AS n FROM user_behavior WHERE timestamp IS NOT NULL GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) <= 5 THEN 0 ELSE 1 END AS s
  FROM pts
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT user_id, make_timestamp(min(timestamp) * 1000000) AS session_start,
       make_timestamp((max(timestamp) + 5) * 1000000) AS session_end, CAST(sum(n) AS BIGINT) AS events
FROM numbered GROUP BY user_id, sid
