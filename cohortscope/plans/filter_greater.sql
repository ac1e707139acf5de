-- Staff with id above 1.
SELECT * FROM staff WHERE id > 1
