-- Businesses that rules over user baskets imply, where the user lacks them.
WITH RECURSIVE
e AS (SELECT DISTINCT user_id AS b, business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
params AS (SELECT greatest(5, (count(DISTINCT b) + 999) // 1000) AS s FROM e),
f AS (SELECT b, i FROM e WHERE i IN (SELECT i FROM e GROUP BY i HAVING count(*) >= (SELECT s FROM params))),
lv(b, last_item, itemset) AS (
  SELECT b, i, [i] FROM f
  UNION ALL
  SELECT lv.b, f.i, list_append(lv.itemset, f.i)
  FROM lv JOIN f ON f.b = lv.b AND f.i > lv.last_item
  QUALIFY count(*) OVER (PARTITION BY list_append(lv.itemset, f.i)) >= (SELECT s FROM params)),
fi AS (SELECT itemset, count(*) AS n FROM lv GROUP BY itemset),
parts AS (SELECT itemset, n, unnest(itemset) AS item FROM fi WHERE len(itemset) > 1),
rules AS (SELECT fi.itemset AS antecedent, item AS consequent, parts.n / fi.n AS confidence
          FROM parts JOIN fi ON fi.itemset = list_filter(parts.itemset, lambda x: x <> item) WHERE 2 * parts.n >= fi.n)
SELECT lv.b AS user_id, consequent AS business_id, max(confidence) AS confidence
FROM lv JOIN rules ON lv.itemset = antecedent
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.b = lv.b AND e.i = consequent)
GROUP BY ALL
