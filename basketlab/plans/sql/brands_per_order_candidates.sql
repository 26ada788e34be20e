-- Distinct itemsets locally frequent in some chunk of brand baskets (order key mod 4).
WITH RECURSIVE
e AS (SELECT b % 4 AS g, b, i FROM (SELECT DISTINCT l_orderkey AS b, CAST(p_brand AS VARCHAR) AS i FROM lineitem JOIN part ON l_partkey = p_partkey WHERE l_orderkey IS NOT NULL AND p_brand IS NOT NULL)),
th AS (SELECT g, (s * n + n_all - 1) // n_all AS t
      FROM (SELECT g, count(DISTINCT b) AS n FROM e GROUP BY g),
           (SELECT count(DISTINCT b) AS n_all, (count(DISTINCT b) + 199) // 200 AS s FROM e)),
f AS (SELECT e.g, e.b, e.i, th.t FROM e JOIN th USING (g)
      QUALIFY count(*) OVER (PARTITION BY e.g, e.i) >= th.t),
lv(g, b, last_item, itemset, k, t) AS (
  SELECT g, b, i, [i], 1, t FROM f
  UNION ALL
  SELECT lv.g, lv.b, f.i, list_append(lv.itemset, f.i), lv.k + 1, lv.t
  FROM lv JOIN f ON f.g = lv.g AND f.b = lv.b AND f.i > lv.last_item
  QUALIFY count(*) OVER (PARTITION BY lv.g, list_append(lv.itemset, f.i)) >= lv.t),
fi AS (SELECT g, itemset, CAST(k AS BIGINT) AS k, count(*) AS support FROM lv GROUP BY g, itemset, k)
SELECT DISTINCT itemset, k FROM fi
