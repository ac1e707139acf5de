-- Operator ids that appear under two or more distinct names in the two logs.
WITH u AS (
    SELECT operate_user_id, operate_user_name FROM group_log
    UNION ALL
    SELECT operate_user_id, operate_user_name FROM campaign_log
)
SELECT operate_user_id,
       list_sort(list(DISTINCT operate_user_name) FILTER (WHERE operate_user_name IS NOT NULL)) AS names,
       count(DISTINCT operate_user_name) AS n_names, count(*) AS "rows"
FROM u GROUP BY operate_user_id
HAVING count(DISTINCT operate_user_name) >= 2
