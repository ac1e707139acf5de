-- Unbroken periods of each employee's status, department and job title.
WITH r AS (SELECT id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, user_status, dep_id, jobs_id FROM staff_daily WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY loaded_at DESC NULLS LAST, user_status DESC NULLS LAST, dep_id DESC NULLS LAST, jobs_id DESC NULLS LAST) = 1),
n AS (SELECT *, dense_rank() OVER (ORDER BY day) AS k FROM r),
g AS (SELECT *, k - row_number() OVER (PARTITION BY id, user_status, dep_id, jobs_id ORDER BY k) AS run FROM n)
SELECT id, user_status, dep_id, jobs_id, min(day) AS valid_from, max(day) AS valid_to FROM g GROUP BY id, user_status, dep_id, jobs_id, run
