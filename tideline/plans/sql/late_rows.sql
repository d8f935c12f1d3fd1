-- Rows dropped by a 10 s watermark over the log read in seq order, with the mark they missed.
WITH marked AS (
  SELECT seq, user_id, behavior, timestamp, (timestamp // 10) * 10 AS ws,
         max(timestamp) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM user_behavior WHERE timestamp IS NOT NULL
)
SELECT seq, user_id, behavior, timestamp, make_timestamp(ws * 1000000) AS window_start, high_mark
FROM marked WHERE ws + 10 <= high_mark - 10
