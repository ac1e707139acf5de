-- Current state of every campaign and its number of status rows.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST, operate_user_id DESC NULLS LAST, operate_user_name DESC NULLS LAST, business_type DESC NULLS LAST, target_count DESC NULLS LAST) AS rn FROM campaign_log) WHERE rn = 1), n AS (SELECT activity_id, count(*) AS n_updates FROM campaign_log GROUP BY activity_id)
SELECT s.activity_id, s.group_id, s.operate_user_id, s.operate_user_name, s.execute_start_time,
       s.business_type, s.status, s.target_count, s.updated_at, n.n_updates
FROM s JOIN n ON s.activity_id = n.activity_id
