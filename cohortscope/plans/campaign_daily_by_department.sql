-- Campaigns and planned audience per (start day, operator's department, business type).
WITH s AS (SELECT * FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST, operate_user_id DESC NULLS LAST, operate_user_name DESC NULLS LAST, business_type DESC NULLS LAST, target_count DESC NULLS LAST) AS rn FROM campaign_log) WHERE rn = 1) WHERE execute_start_time IS NOT NULL)
SELECT CAST(s.execute_start_time AS DATE) AS day, st.dep_id, s.business_type,
       count(DISTINCT s.activity_id) AS campaigns, CAST(sum(s.target_count) AS BIGINT) AS audience
FROM s JOIN staff st ON s.operate_user_id = st.id
GROUP BY CAST(s.execute_start_time AS DATE), st.dep_id, s.business_type
