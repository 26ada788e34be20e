-- Number of user baskets of each size.
SELECT n_items, count(*) AS n_baskets FROM (
  SELECT user_id, count(DISTINCT business_id) AS n_items FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id)
GROUP BY n_items
