-- Three highest-revenue titles per hour, ties by title.
WITH h AS (
  SELECT make_timestamp(epoch_us(create_time) // 3600000000 * 3600000000) AS window_start, title,
         CAST(sum(money) AS BIGINT) AS revenue
  FROM video_orders WHERE title IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY revenue DESC, title COLLATE "binary") AS rank FROM h
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, title, revenue FROM r WHERE rank <= 3
