-- The staff table.
SELECT * FROM staff
