-- Staff name and type as a map of text values.
SELECT id, MAP {'user_name': user_name, 'user_type': CAST(user_type AS VARCHAR)} AS attrs FROM staff
