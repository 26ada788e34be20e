-- Brand sets bought together in at least ceil(N/200) orders.
WITH RECURSIVE
e AS (SELECT DISTINCT l_orderkey AS b, CAST(p_brand AS VARCHAR) AS i FROM lineitem JOIN part ON l_partkey = p_partkey WHERE l_orderkey IS NOT NULL AND p_brand IS NOT NULL),
params AS (SELECT (count(DISTINCT b) + 199) // 200 AS s FROM e),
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
