-- Membership rows of the day for each requested key, keys with no rows included.
WITH k(group_key) AS (VALUES ('4102'), ('4200'), ('4217'))
SELECT k.group_key, count(m.user_id) AS "rows"
FROM k LEFT JOIN membership m ON m.group_key = k.group_key AND m.dt = '20260317'
GROUP BY k.group_key
