-- Per chunk (rank of user id mod 2): basket count, largest basket, and the overall count.
WITH s AS (SELECT user_id, count(DISTINCT business_id) AS n_items FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id),
c AS (SELECT n_items, (row_number() OVER (ORDER BY user_id) - 1) % 2 AS chunk_id FROM s)
SELECT CAST(chunk_id AS BIGINT) AS chunk_id, count(*) AS n_baskets, CAST(max(n_items) AS BIGINT) AS max_items,
       (SELECT count(*) FROM s) AS total_baskets
FROM c GROUP BY chunk_id
