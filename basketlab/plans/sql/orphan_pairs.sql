-- Pairs whose user or business is missing from the users or businesses table.
SELECT r.user_id, r.business_id,
       CASE WHEN u.user_id IS NULL AND b.business_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' ELSE 'business' END AS missing,
       r.n_rows
FROM (SELECT user_id, business_id, count(*) AS n_rows FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id) r
LEFT JOIN users u ON u.user_id = r.user_id
LEFT JOIN businesses b ON b.business_id = r.business_id
WHERE u.user_id IS NULL OR b.business_id IS NULL
