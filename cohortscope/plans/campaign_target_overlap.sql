-- Users shared by campaigns that start on the same day.
WITH s AS (SELECT *, CAST(execute_start_time AS DATE) AS day, strftime(CAST(execute_start_time AS DATE), '%Y%m%d') AS dt
      FROM campaign_log QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
          execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST) = 1),
t AS (SELECT DISTINCT s.dt, activity_id, user_id FROM s JOIN membership m ON m.dt = s.dt AND m.group_id = s.group_id)
SELECT a.dt, a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS shared
FROM t a JOIN t b ON a.dt = b.dt AND a.user_id = b.user_id AND a.activity_id < b.activity_id GROUP BY ALL
