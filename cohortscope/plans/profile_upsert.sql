-- Each user's newest profile row, columns as stored.
SELECT user_id, phone, sex, age, education, updated_at FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST, education DESC NULLS LAST, phone DESC NULLS LAST) AS rn FROM user_profile) WHERE rn = 1)
