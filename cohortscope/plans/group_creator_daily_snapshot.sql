-- The group creator report as of each day of March 2026 over a 30-day window.
WITH days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-30', INTERVAL 1 DAY) t(d)
), c AS (
    SELECT days.day, g.operate_user_name, g.operate_user_id, count(*) AS cnt
    FROM days JOIN group_log g
      ON g.created >= days.day - INTERVAL 29 DAY AND g.created < days.day + INTERVAL 1 DAY
    WHERE g.group_type IN (1, 2)
    GROUP BY days.day, g.operate_user_name, g.operate_user_id
)
SELECT c.day, c.operate_user_name, c.operate_user_id, c.cnt, s.dep_id, d.dep_name, s.jobs_id, j.sta_name
FROM c JOIN staff s ON c.operate_user_id = s.id AND s.user_status = 1
       JOIN department d ON s.dep_id = d.id
       JOIN job_title j ON s.jobs_id = j.id
