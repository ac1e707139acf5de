-- Group log rows with their operator's staff row.
SELECT g.group_id, g.operate_user_id, g.operate_user_name, s.id, s.user_name, s.dep_id
FROM group_log g JOIN staff s ON g.operate_user_id = s.id
