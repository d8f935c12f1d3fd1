-- One row per seq; rows sharing a seq are identical replays.
SELECT DISTINCT * FROM user_behavior
