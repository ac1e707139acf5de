-- Chosen group log columns, renamed.
SELECT operate_user_name, operate_user_id, group_type AS type, created FROM group_log
