-- Groups created and distinct campaigns run since the cutoff per staff or operator id.
WITH g AS (
    SELECT operate_user_id AS id, count(*) AS groups FROM group_log
    WHERE created >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY operate_user_id
), c AS (
    SELECT operate_user_id AS id, count(DISTINCT activity_id) AS campaigns FROM campaign_log
    WHERE execute_start_time >= TIMESTAMP '2026-01-01 00:00:00' GROUP BY operate_user_id
), ids AS (SELECT id FROM staff UNION SELECT id FROM g UNION SELECT id FROM c)
SELECT i.id, s.id IS NOT NULL AS in_staff, s.user_name, s.dep_id,
       coalesce(g.groups, 0) AS groups, coalesce(c.campaigns, 0) AS campaigns
FROM ids i LEFT JOIN staff s ON s.id = i.id LEFT JOIN g ON g.id = i.id LEFT JOIN c ON c.id = i.id
