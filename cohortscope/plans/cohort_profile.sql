-- Member-row counts by sex, exact age and education for the chosen keys on one day.
WITH pairs AS (
    SELECT m.group_key, p.sex, p.age, p.education
    FROM membership m JOIN user_profile p ON m.user_id = p.user_id
    WHERE m.dt = '20260317' AND m.group_key IN ('4102', '4200', '4217')
)
SELECT group_key, 'sex' AS attribute, sex AS value, count(*) AS cnt FROM pairs GROUP BY group_key, sex
UNION ALL
SELECT group_key, 'age', CAST(age AS VARCHAR), count(*) FROM pairs GROUP BY group_key, age
UNION ALL
SELECT group_key, 'education', education, count(*) FROM pairs GROUP BY group_key, education
