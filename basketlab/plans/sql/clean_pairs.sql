-- Distinct non-null (user, business) pairs with their number of distinct review ids.
SELECT user_id, business_id, count(DISTINCT review_id) AS n_reviews
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id
