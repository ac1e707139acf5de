-- Names of people with id above 1.
SELECT user_name AS name FROM staff WHERE id > 1
