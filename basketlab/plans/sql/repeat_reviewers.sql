-- Pairs with at least two distinct review ids, with the first and last review time.
SELECT user_id, business_id, count(DISTINCT review_id) AS n_reviews,
       min(review_ts) AS first_ts, max(review_ts) AS last_ts
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id HAVING count(DISTINCT review_id) >= 2
