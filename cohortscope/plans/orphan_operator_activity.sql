-- Log rows whose operator id is not a staff id, per log and operator.
SELECT 'group_log' AS source, operate_user_id, count(*) AS "rows", min(created) AS first_seen,
       max(created) AS last_seen
FROM group_log g WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.id = g.operate_user_id)
GROUP BY operate_user_id
UNION ALL
SELECT 'campaign_log', operate_user_id, count(*), min(updated_at), max(updated_at)
FROM campaign_log c WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.id = c.operate_user_id)
GROUP BY operate_user_id
