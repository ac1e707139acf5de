-- The first twenty staff rows by id.
SELECT * FROM staff ORDER BY id LIMIT 20
