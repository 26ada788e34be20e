-- The 100 business pairs held together by the most user baskets.
WITH p AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
pc AS (SELECT a.business_id AS item_a, b.business_id AS item_b, count(*) AS support
       FROM p a JOIN p b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY support DESC, item_a, item_b) AS position, item_a, item_b, support
FROM pc ORDER BY support DESC, item_a, item_b LIMIT 100
