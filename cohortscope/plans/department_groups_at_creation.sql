-- Groups per month and the department of the operator on the latest snapshot day.
WITH r AS (SELECT id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, user_status, dep_id FROM staff_daily WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY loaded_at DESC NULLS LAST, user_status DESC NULLS LAST, dep_id DESC NULLS LAST, jobs_id DESC NULLS LAST) = 1),
l AS (SELECT operate_user_id AS id, CAST(created AS DATE) AS d, (SELECT max(day) FROM r WHERE day <= CAST(created AS DATE)) AS day FROM group_log WHERE group_type IN (1, 2))
SELECT CAST(date_trunc('month', d) AS DATE) AS month, dep_id, count(*) AS groups, count(DISTINCT l.id) AS operators
FROM l JOIN r USING (id, day) WHERE user_status = 1 GROUP BY ALL
