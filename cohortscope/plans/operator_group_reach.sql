-- Per operator: their groups with members on the day and the distinct users those groups hold.
WITH r AS (
    SELECT g.operate_user_id, m.group_id, m.user_id
    FROM membership m JOIN group_log g ON m.group_id = g.group_id
    WHERE m.dt = '20260317'
)
SELECT operate_user_id, count(DISTINCT group_id) AS groups, count(DISTINCT user_id) AS users
FROM r GROUP BY operate_user_id
