-- Members of each finished campaign's target group who opened a push within 72 hours of its start.
WITH s AS (
    SELECT *, strftime(CAST(execute_start_time AS DATE), '%Y%m%d') AS dt FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST, operate_user_id DESC NULLS LAST, operate_user_name DESC NULLS LAST, business_type DESC NULLS LAST, target_count DESC NULLS LAST) AS rn FROM campaign_log) WHERE rn = 1)
    WHERE status = 'finished' AND group_id IS NOT NULL AND execute_start_time IS NOT NULL
), mem AS (
    SELECT DISTINCT s.activity_id, m.user_id
    FROM s JOIN membership m ON m.dt = s.dt AND m.group_id = s.group_id
), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST, education DESC NULLS LAST, phone DESC NULLS LAST) AS rn FROM user_profile) WHERE rn = 1),
up AS (SELECT user_id, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np FROM cur),
opens AS (SELECT CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np, log_time FROM phone_log WHERE action = 'push_open'),
resp AS (
    SELECT DISTINCT mem.activity_id, mem.user_id
    FROM mem JOIN s ON mem.activity_id = s.activity_id
             JOIN up ON mem.user_id = up.user_id
             JOIN opens o ON o.np = up.np
    WHERE up.np IS NOT NULL AND o.log_time >= s.execute_start_time
      AND o.log_time < s.execute_start_time + INTERVAL 72 HOUR
), t AS (SELECT activity_id, count(*) AS members FROM mem GROUP BY activity_id),
r AS (SELECT activity_id, count(*) AS responders FROM resp GROUP BY activity_id)
SELECT s.activity_id, s.group_id, s.dt, coalesce(t.members, 0) AS members,
       coalesce(r.responders, 0) AS responders,
       CASE WHEN coalesce(t.members, 0) > 0 THEN coalesce(r.responders, 0) / t.members END AS rate
FROM s LEFT JOIN t ON s.activity_id = t.activity_id LEFT JOIN r ON s.activity_id = r.activity_id
