-- Views per product over the whole log.
SELECT product_id, count(*) AS views FROM user_behavior
WHERE behavior = 'pv' AND product_id IS NOT NULL GROUP BY product_id
