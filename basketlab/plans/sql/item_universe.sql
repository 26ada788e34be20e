-- Distinct businesses in each chunk (rank of user id mod 2) of user baskets.
WITH p AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
c AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1) % 2 AS chunk_id FROM (SELECT DISTINCT user_id FROM p))
SELECT DISTINCT CAST(c.chunk_id AS BIGINT) AS chunk_id, p.business_id AS item FROM p JOIN c USING (user_id)
