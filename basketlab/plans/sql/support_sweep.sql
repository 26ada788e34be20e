-- Number and largest size of frequent itemsets of user baskets at support fractions 0.004, 0.002 and 0.001.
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
fi AS (SELECT itemset, CAST(k AS BIGINT) AS k, count(*) AS support FROM lv GROUP BY itemset, k)
SELECT v.f, v.support, count(fi.support) AS n_itemsets, CAST(coalesce(max(fi.k), 0) AS BIGINT) AS max_k
FROM (SELECT CAST(f AS DOUBLE) AS f, CAST(greatest(5, (n + d - 1) // d) AS BIGINT) AS support
      FROM (VALUES (0.004, 250), (0.002, 500), (0.001, 1000)) t(f, d), (SELECT count(DISTINCT b) AS n FROM e)) v
LEFT JOIN fi ON fi.support >= v.support
GROUP BY v.f, v.support
