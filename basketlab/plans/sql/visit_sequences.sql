-- Frequent sequences of businesses visited within a day, each later than the one before.
WITH RECURSIVE
e AS (SELECT user_id || chr(31) || CAST(CAST(checkin_ts AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS b, business_id AS i,
             min(checkin_ts) AS t
      FROM checkins WHERE user_id IS NOT NULL GROUP BY ALL),
params AS (SELECT greatest(5, (count(DISTINCT b) + 999) // 1000) AS s FROM e),
f AS (SELECT * FROM e WHERE i IN (SELECT i FROM e GROUP BY i HAVING count(*) >= (SELECT s FROM params))),
lv(b, t, sequence, k) AS (
  SELECT b, t, [i], 1 FROM f
  UNION ALL
  SELECT lv.b, f.t, list_append(lv.sequence, f.i), lv.k + 1
  FROM lv JOIN f ON f.b = lv.b AND f.t > lv.t
  QUALIFY count(*) OVER (PARTITION BY list_append(lv.sequence, f.i)) >= (SELECT s FROM params))
SELECT sequence, CAST(k AS BIGINT) AS k, count(*) AS support FROM lv GROUP BY sequence, k
