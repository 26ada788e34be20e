-- For each business the ten others with the most similar sets of reviewers.
WITH e AS (SELECT DISTINCT user_id AS u, business_id AS i FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
n AS (SELECT i, count(*) AS n FROM e GROUP BY i),
both_held AS (SELECT a.i AS a, b.i AS b, count(*) AS shared FROM e a JOIN e b ON a.u = b.u AND a.i <> b.i GROUP BY ALL HAVING count(*) >= 5),
r AS (SELECT a AS business_id, b AS related_id, shared, shared / (x.n + y.n - shared) AS similarity
      FROM both_held JOIN n x ON x.i = a JOIN n y ON y.i = b)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, related_id) AS position,
       related_id, shared, similarity
FROM r QUALIFY position <= 10
