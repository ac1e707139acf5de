-- The campaign creator report as of each day of March 2026 over a 30-day window.
WITH days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-30', INTERVAL 1 DAY) t(d)
), c AS (
    SELECT days.day, l.operate_user_id, l.operate_user_name, count(DISTINCT l.activity_id) AS cnt
    FROM days JOIN campaign_log l
      ON CAST(l.execute_start_time AS DATE) BETWEEN days.day - INTERVAL 29 DAY AND days.day
    WHERE l.business_type = 1
    GROUP BY days.day, l.operate_user_id, l.operate_user_name
)
SELECT c.day, c.operate_user_id, c.operate_user_name, c.cnt, s.dep_id, d.dep_name
FROM c JOIN staff s ON c.operate_user_id = s.id AND s.user_status = 1
       JOIN department d ON s.dep_id = d.id
