-- Current state of every campaign, columns as stored.
SELECT activity_id, group_id, operate_user_id, operate_user_name, execute_start_time, business_type,
       status, target_count, updated_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST, operate_user_id DESC NULLS LAST, operate_user_name DESC NULLS LAST, business_type DESC NULLS LAST, target_count DESC NULLS LAST) AS rn FROM campaign_log) WHERE rn = 1)
