-- Staff whose name starts with 王.
SELECT * FROM staff WHERE starts_with(user_name, '王')
