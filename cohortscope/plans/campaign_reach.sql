-- Distinct members of each finished campaign's target group on its start day.
WITH s AS (
    SELECT *, strftime(CAST(execute_start_time AS DATE), '%Y%m%d') AS dt FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST, operate_user_id DESC NULLS LAST, operate_user_name DESC NULLS LAST, business_type DESC NULLS LAST, target_count DESC NULLS LAST) AS rn FROM campaign_log) WHERE rn = 1)
    WHERE status = 'finished' AND group_id IS NOT NULL AND execute_start_time IS NOT NULL
), sizes AS (SELECT dt, group_id, count(DISTINCT user_id) AS n FROM membership GROUP BY dt, group_id),
days AS (SELECT DISTINCT dt FROM membership)
SELECT s.activity_id, s.group_id, s.dt, s.target_count,
       CASE WHEN d.dt IS NULL THEN NULL ELSE coalesce(z.n, 0) END AS reach
FROM s LEFT JOIN sizes z ON s.dt = z.dt AND s.group_id = z.group_id LEFT JOIN days d ON s.dt = d.dt
