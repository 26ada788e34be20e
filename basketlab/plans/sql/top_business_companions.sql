-- Frequent itemsets of user baskets that contain the business in the most baskets, with share of its support.
WITH RECURSIVE
e AS (SELECT DISTINCT user_id AS b, business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
params AS (SELECT greatest(5, (count(DISTINCT b) + 999) // 1000) AS s FROM e),
f AS (SELECT b, i FROM e
      WHERE i IN (SELECT i FROM e GROUP BY i HAVING count(*) >= (SELECT s FROM params))),
lv(b, last_item, itemset, k) AS (
  SELECT b, i, [i], 1 FROM f
  UNION ALL
  SELECT lv.b, f.i, list_append(lv.itemset, f.i), lv.k + 1
  FROM lv JOIN f ON f.b = lv.b AND f.i > lv.last_item
  QUALIFY count(*) OVER (PARTITION BY list_append(lv.itemset, f.i)) >= (SELECT s FROM params)),
fi AS (SELECT itemset, CAST(k AS BIGINT) AS k, count(*) AS support FROM lv GROUP BY itemset, k),
anchor AS (SELECT i, count(*) AS n FROM e GROUP BY i ORDER BY n DESC, i LIMIT 1)
SELECT itemset, k, support, CAST(support AS DOUBLE) / (SELECT n FROM anchor) AS share
FROM fi WHERE k >= 2 AND list_contains(itemset, (SELECT i FROM anchor))
