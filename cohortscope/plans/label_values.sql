-- Staff names with a label; NULL written as null.
SELECT id, 'Name: ' || coalesce(user_name, 'null') AS label FROM staff
