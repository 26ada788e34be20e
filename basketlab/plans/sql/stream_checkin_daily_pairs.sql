-- Per UTC day, business pairs visited by the same user that day, by at least two users.
WITH v AS (SELECT DISTINCT date_trunc('day', checkin_ts AT TIME ZONE 'UTC') AS d, user_id, business_id
           FROM checkins WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
SELECT timezone('UTC', a.d) AS window_start, a.business_id AS business_a, b.business_id AS business_b, count(*) AS users
FROM v a JOIN v b ON a.d = b.d AND a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.d, a.business_id, b.business_id HAVING count(*) >= 2
