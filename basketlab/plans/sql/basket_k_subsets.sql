-- Every unordered pair of distinct businesses within each user's basket.
WITH p AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
SELECT a.user_id, a.business_id AS item_a, b.business_id AS item_b
FROM p a JOIN p b ON a.user_id = b.user_id AND a.business_id < b.business_id
