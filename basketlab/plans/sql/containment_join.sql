-- Probe itemsets (pairs and triples of the 8 businesses with most users) and the users holding all their items.
WITH p AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
top AS (SELECT business_id AS i FROM p GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 8),
probes AS (SELECT [a.i, b.i] AS itemset FROM top a JOIN top b ON a.i < b.i
           UNION ALL
           SELECT [a.i, b.i, c.i] FROM top a JOIN top b ON a.i < b.i JOIN top c ON b.i < c.i),
bk AS (SELECT user_id, list(business_id) AS items FROM p GROUP BY user_id)
SELECT probes.itemset, bk.user_id FROM probes JOIN bk ON list_has_all(bk.items, probes.itemset)
