-- Staff per user type.
SELECT user_type, count(*) AS cnt FROM staff GROUP BY user_type
