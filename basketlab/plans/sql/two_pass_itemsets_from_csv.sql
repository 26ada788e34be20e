-- Frequent itemsets of user baskets built from well-formed exported lines, support max(5, ceil(N/1000)).
WITH RECURSIVE
t AS (SELECT file_name, line_no, regexp_replace(value, chr(13) || '$', '') AS v FROM review_lines),
c AS (SELECT *, v = 'user_id,business_id' AS is_header,
             length(v) - length(replace(v, ',', '')) AS commas FROM t),
pp AS (SELECT file_name, line_no, split_part(v, ',', 1) AS user_id, split_part(v, ',', 2) AS business_id
       FROM c WHERE NOT is_header AND commas = 1),
e AS (SELECT DISTINCT user_id AS b, business_id AS i FROM pp),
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
SELECT itemset, k, support FROM fi
