-- Phone log activity per user matched on a normalised phone owned by exactly one user.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST, education DESC NULLS LAST, phone DESC NULLS LAST) AS rn FROM user_profile) WHERE rn = 1),
owners AS (
    SELECT np, min(user_id) AS user_id FROM (SELECT user_id, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np FROM cur) WHERE np IS NOT NULL
    GROUP BY np HAVING count(*) = 1
), l AS (SELECT *, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np FROM phone_log)
SELECT o.user_id, count(*) AS events, count(DISTINCT l.action) AS actions,
       min(l.log_time) AS first_time, max(l.log_time) AS last_time
FROM l LEFT JOIN owners o ON l.np = o.np
GROUP BY o.user_id
