-- Staff appended twice.
SELECT * FROM staff UNION ALL SELECT * FROM staff
