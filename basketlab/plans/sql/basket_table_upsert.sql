-- Final stored basket table after merging every daily batch: distinct businesses per user.
SELECT user_id, list_sort(list_distinct(list(business_id))) AS items, count(DISTINCT business_id) AS n_items
FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id
