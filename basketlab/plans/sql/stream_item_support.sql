-- Final number of distinct reviewers of each business over the whole stream.
SELECT business_id, support FROM (
  SELECT business_id, count(DISTINCT user_id) AS support FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY business_id)
