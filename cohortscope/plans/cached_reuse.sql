-- Active staff: the total (user_type NULL) and the count per user type.
SELECT CAST(NULL AS INTEGER) AS user_type, count(*) AS cnt FROM staff WHERE user_status = 1
UNION ALL
SELECT user_type, count(*) FROM staff WHERE user_status = 1 GROUP BY user_type
