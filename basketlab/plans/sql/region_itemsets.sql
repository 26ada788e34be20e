-- Frequent itemsets of user baskets restricted to each region's businesses, at max(5, ceil(N_r/1000)).
WITH RECURSIVE
e AS (SELECT DISTINCT bz.region AS g, r.user_id AS b, r.business_id AS i
      FROM reviews r JOIN businesses bz ON bz.business_id = r.business_id
      WHERE r.user_id IS NOT NULL AND r.business_id IS NOT NULL AND bz.region IS NOT NULL),
th AS (SELECT g, greatest(5, (n + 999) // 1000) AS t FROM (SELECT g, count(DISTINCT b) AS n FROM e GROUP BY g)),
f AS (SELECT e.g, e.b, e.i, th.t FROM e JOIN th USING (g)
      QUALIFY count(*) OVER (PARTITION BY e.g, e.i) >= th.t),
lv(g, b, last_item, itemset, k, t) AS (
  SELECT g, b, i, [i], 1, t FROM f
  UNION ALL
  SELECT lv.g, lv.b, f.i, list_append(lv.itemset, f.i), lv.k + 1, lv.t
  FROM lv JOIN f ON f.g = lv.g AND f.b = lv.b AND f.i > lv.last_item
  QUALIFY count(*) OVER (PARTITION BY lv.g, list_append(lv.itemset, f.i)) >= lv.t),
fi AS (SELECT g, itemset, CAST(k AS BIGINT) AS k, count(*) AS support FROM lv GROUP BY g, itemset, k)
SELECT g AS region, itemset, k, support FROM fi
