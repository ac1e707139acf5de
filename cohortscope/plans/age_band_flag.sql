-- Every profile row flagged 1 when 10 <= age < 20, else 0.
SELECT user_id, updated_at, age, CAST(CASE WHEN age >= 10 AND age < 20 THEN 1 ELSE 0 END AS INTEGER) AS age_flag
FROM user_profile
