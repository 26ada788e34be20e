-- Candidates of user baskets whose total support is below s.
WITH RECURSIVE
e AS (SELECT c.g, p.b, p.i FROM (SELECT DISTINCT user_id AS b, business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL) p JOIN
      (SELECT b, (row_number() OVER (ORDER BY b) - 1) % 2 AS g FROM (SELECT DISTINCT b FROM (SELECT DISTINCT user_id AS b, business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL))) c USING (b)),
th AS (SELECT g, (s * n + n_all - 1) // n_all AS t
      FROM (SELECT g, count(DISTINCT b) AS n FROM e GROUP BY g),
           (SELECT count(DISTINCT b) AS n_all, greatest(5, (count(DISTINCT b) + 999) // 1000) AS s FROM e)),
f AS (SELECT e.g, e.b, e.i, th.t FROM e JOIN th USING (g)
      QUALIFY count(*) OVER (PARTITION BY e.g, e.i) >= th.t),
lv(g, b, last_item, itemset, k, t) AS (
  SELECT g, b, i, [i], 1, t FROM f
  UNION ALL
  SELECT lv.g, lv.b, f.i, list_append(lv.itemset, f.i), lv.k + 1, lv.t
  FROM lv JOIN f ON f.g = lv.g AND f.b = lv.b AND f.i > lv.last_item
  QUALIFY count(*) OVER (PARTITION BY lv.g, list_append(lv.itemset, f.i)) >= lv.t),
fi AS (SELECT g, itemset, CAST(k AS BIGINT) AS k, count(*) AS support FROM lv GROUP BY g, itemset, k),
cand AS (SELECT DISTINCT itemset, k FROM fi),
bk AS (SELECT g, b, list(i) AS items FROM e GROUP BY g, b),
chunks AS (SELECT DISTINCT g FROM e),
cc AS (SELECT ch.g, c.itemset, c.k,
              (SELECT count(*) FROM bk WHERE bk.g = ch.g AND list_has_all(bk.items, c.itemset)) AS local_count
       FROM cand c, chunks ch),
tot AS (SELECT itemset, k, CAST(sum(local_count) AS BIGINT) AS support FROM cc GROUP BY itemset, k)
SELECT itemset, k, support FROM tot WHERE support < (SELECT greatest(5, (count(DISTINCT b) + 999) // 1000) FROM e)
