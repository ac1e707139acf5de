-- Per (dt, group): distinct members and those whose phone had log activity that day.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST, education DESC NULLS LAST, phone DESC NULLS LAST) AS rn FROM user_profile) WHERE rn = 1),
up AS (SELECT user_id, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np FROM cur),
m AS (SELECT DISTINCT dt, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, group_id, user_id FROM membership WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL),
act AS (
    SELECT DISTINCT up.user_id, CAST(l.log_time AS DATE) AS day
    FROM (SELECT log_time, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np FROM phone_log) l JOIN up ON l.np = up.np
    WHERE l.np IS NOT NULL
)
SELECT m.dt, m.group_id, count(*) AS members, count(act.user_id) AS active
FROM m LEFT JOIN act ON m.user_id = act.user_id AND m.day = act.day
GROUP BY m.dt, m.group_id
