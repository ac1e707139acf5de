-- Groups and distinct operators per (department, job title), per department and overall.
WITH r AS (
    SELECT g.operate_user_id, s.dep_id, s.jobs_id
    FROM group_log g JOIN staff s ON g.operate_user_id = s.id AND s.user_status = 1
    WHERE g.created >= TIMESTAMP '2026-01-01 00:00:00' AND g.group_type IN (1, 2)
)
SELECT 'dep_job' AS level, dep_id, jobs_id, count(*) AS groups, count(DISTINCT operate_user_id) AS operators
FROM r GROUP BY dep_id, jobs_id
UNION ALL
SELECT 'dep', dep_id, NULL, count(*), count(DISTINCT operate_user_id) FROM r GROUP BY dep_id
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT operate_user_id) FROM r
