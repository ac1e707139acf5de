-- Group log rows per (operator name, operator id).
SELECT operate_user_name, operate_user_id, count(*) AS cnt FROM group_log
GROUP BY operate_user_name, operate_user_id
