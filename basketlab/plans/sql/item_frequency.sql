-- Support of each business over user baskets and its competition rank.
SELECT business_id, support, rank() OVER (ORDER BY support DESC) AS rank FROM (
  SELECT business_id, count(DISTINCT user_id) AS support FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY business_id)
