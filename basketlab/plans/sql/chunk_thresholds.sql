-- Per chunk (rank of user id mod 2): basket count and ceil(s * n_p / N) in integers.
WITH u AS (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
c AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1) % 2 AS chunk_id FROM u),
n AS (SELECT count(*) AS n_all, greatest(5, (count(*) + 999) // 1000) AS s FROM u)
SELECT CAST(chunk_id AS BIGINT) AS chunk_id, count(*) AS n_baskets, (s * count(*) + n_all - 1) // n_all AS threshold
FROM c, n GROUP BY chunk_id, s, n_all
