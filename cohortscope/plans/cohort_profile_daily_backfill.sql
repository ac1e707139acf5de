-- The cohort profile of the chosen keys for every day from 2026-03-01 to 2026-03-30.
WITH pairs AS (
    SELECT m.dt, m.group_key, p.sex, p.age, p.education
    FROM membership m JOIN user_profile p ON m.user_id = p.user_id
    WHERE m.group_key IN ('4102', '4200', '4217') AND regexp_full_match(m.dt, '[0-9]{8}')
      AND CAST(try_strptime(m.dt, '%Y%m%d') AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'
)
SELECT dt, group_key, 'sex' AS attribute, sex AS value, count(*) AS cnt FROM pairs GROUP BY dt, group_key, sex
UNION ALL
SELECT dt, group_key, 'age', CAST(age AS VARCHAR), count(*) FROM pairs GROUP BY dt, group_key, age
UNION ALL
SELECT dt, group_key, 'education', education, count(*) FROM pairs GROUP BY dt, group_key, education
