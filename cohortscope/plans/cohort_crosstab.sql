-- Member-row counts per group id by sex and by education, groups chosen through their keys.
WITH pairs AS (
    SELECT m.group_id, p.sex, p.education
    FROM membership m JOIN user_profile p ON m.user_id = p.user_id
    WHERE m.dt = '20260317' AND m.group_key IN ('4102', '4200', '4217')
)
SELECT group_id, 'sex' AS attribute, sex AS value, count(*) AS cnt FROM pairs GROUP BY group_id, sex
UNION ALL
SELECT group_id, 'education', education, count(*) FROM pairs GROUP BY group_id, education
