-- Groups per operator id.
SELECT operate_user_id, count(*) AS cnt FROM group_log GROUP BY operate_user_id
