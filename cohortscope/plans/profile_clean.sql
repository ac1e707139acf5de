-- Each user's current profile in canonical form.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST, education DESC NULLS LAST, phone DESC NULLS LAST) AS rn FROM user_profile) WHERE rn = 1), f AS (SELECT *, lower(trim(sex)) AS s, lower(trim(education)) AS e FROM cur)
SELECT user_id,
       CASE WHEN s IN ('m', 'male', '男') THEN 'M' WHEN s IN ('f', 'female', '女') THEN 'F' END AS sex,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       CASE WHEN e IN ('unknown', '') THEN NULL WHEN e = '本科' THEN 'bachelor' WHEN e = '硕士' THEN 'master'
            WHEN e = '高中' THEN 'high school' WHEN e = '大专' THEN 'junior college' ELSE e END AS education,
       CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS phone,
       updated_at
FROM f
