-- Each user's distinct businesses in code-point order, and their number.
SELECT user_id, list_sort(list_distinct(list(business_id))) AS items, count(DISTINCT business_id) AS n_items
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id
