-- Staff contacts whose name starts with the prefix.
SELECT user_name, email, mobile FROM staff WHERE starts_with(user_name, '小')
