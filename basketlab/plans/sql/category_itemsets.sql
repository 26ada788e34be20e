-- Frequent sets of category labels per user basket, support max(5, ceil(N/10)).
WITH RECURSIVE
e AS (SELECT DISTINCT p.user_id AS b, c.category AS i
      FROM (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL) p
      JOIN (SELECT business_id, unnest(categories) AS category FROM businesses) c USING (business_id)
      WHERE c.category IS NOT NULL),
params AS (SELECT greatest(5, (count(DISTINCT b) + 9) // 10) AS s FROM e),
f AS (SELECT b, i FROM e
      WHERE i IN (SELECT i FROM e GROUP BY i HAVING count(*) >= (SELECT s FROM params))),
lv(b, last_item, itemset, k) AS (
  SELECT b, i, [i], 1 FROM f
  UNION ALL
  SELECT lv.b, f.i, list_append(lv.itemset, f.i), lv.k + 1
  FROM lv JOIN f ON f.b = lv.b AND f.i > lv.last_item
  QUALIFY count(*) OVER (PARTITION BY list_append(lv.itemset, f.i)) >= (SELECT s FROM params)),
fi AS (SELECT itemset, CAST(k AS BIGINT) AS k, count(*) AS support FROM lv GROUP BY itemset, k)
SELECT itemset, k, support FROM fi
