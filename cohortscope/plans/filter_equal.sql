-- Active staff.
SELECT * FROM staff WHERE user_status = 1
