-- Campaigns per user, in all and within their busiest seven days.
WITH s AS (SELECT *, CAST(execute_start_time AS DATE) AS day, strftime(CAST(execute_start_time AS DATE), '%Y%m%d') AS dt
      FROM campaign_log QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
          execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST) = 1),
t AS (SELECT DISTINCT user_id, activity_id, day FROM s JOIN membership m ON m.dt = s.dt AND m.group_id = s.group_id WHERE status = 'finished' AND s.group_id IS NOT NULL AND execute_start_time IS NOT NULL),
w AS (SELECT user_id, day, count(*) OVER (PARTITION BY user_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS n FROM t)
SELECT user_id, count(*) AS campaigns, max(n) AS busiest, max(day) AS last_day FROM w GROUP BY user_id
