-- Report of user baskets of businesses from well-formed exported lines at a support of 5, two chunks by rank of user id.
WITH RECURSIVE
t AS (SELECT file_name, line_no, regexp_replace(value, chr(13) || '$', '') AS v FROM district_lines),
c AS (SELECT *, v = 'user_id,business_id' AS is_header,
             length(v) - length(replace(v, ',', '')) AS commas FROM t),
pp AS (SELECT file_name, line_no, split_part(v, ',', 1) AS user_id, split_part(v, ',', 2) AS business_id
       FROM c WHERE NOT is_header AND commas = 1),
e AS (SELECT c.g, p.b, p.i FROM (SELECT DISTINCT user_id AS b, business_id AS i FROM pp) p JOIN
      (SELECT b, (row_number() OVER (ORDER BY b) - 1) % 2 AS g FROM (SELECT DISTINCT b FROM (SELECT DISTINCT user_id AS b, business_id AS i FROM pp))) c USING (b)),
th AS (SELECT g, (s * n + n_all - 1) // n_all AS t
      FROM (SELECT g, count(DISTINCT b) AS n FROM e GROUP BY g),
           (SELECT count(DISTINCT b) AS n_all, 5 AS s FROM e)),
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
tot AS (SELECT itemset, k, CAST(sum(local_count) AS BIGINT) AS support FROM cc GROUP BY itemset, k),
rendered AS (SELECT itemset, k, '(' || array_to_string(list_transform(itemset, lambda x: '''' || x || ''''), ', ') || ')' AS r FROM cand),
freq AS (SELECT t.itemset, t.k, '(' || array_to_string(list_transform(t.itemset, lambda x: '''' || x || ''''), ', ') || ')' AS r FROM tot t WHERE t.support >= 5),
rows AS (SELECT 0 AS sec, 0 AS lk, 0 AS sub, 'Candidates:' AS line
         UNION ALL SELECT 0, k, 1, string_agg(r, ',' ORDER BY itemset) FROM rendered GROUP BY k
         UNION ALL SELECT 0, k, 2, '' FROM rendered GROUP BY k
         UNION ALL SELECT 1, 0, 0, 'Frequent Itemsets:'
         UNION ALL SELECT 1, k, 1, string_agg(r, ',' ORDER BY itemset) FROM freq GROUP BY k
         UNION ALL SELECT 1, k, 2, '' FROM freq GROUP BY k)
SELECT row_number() OVER (ORDER BY sec, lk, sub) AS line_no, line FROM rows
