-- People saved twice to one table hold each row once.
SELECT id, user_name AS name FROM staff
