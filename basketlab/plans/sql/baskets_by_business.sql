-- Each business's distinct users in code-point order, and their number.
SELECT business_id, list_sort(list_distinct(list(user_id))) AS items, count(DISTINCT user_id) AS n_items
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY business_id
