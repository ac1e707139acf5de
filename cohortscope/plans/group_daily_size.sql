-- Distinct members and rows per (dt, group_id).
SELECT dt, group_id, count(DISTINCT user_id) AS members, count(*) AS "rows"
FROM membership WHERE group_id IS NOT NULL GROUP BY dt, group_id
