-- Openers in each campaign's audience, and openers to expect from the share among similar users outside it.
WITH campaigns AS (
    SELECT activity_id, group_id, execute_start_time AS start, strftime(execute_start_time, '%Y%m%d') AS dt
    FROM (SELECT * FROM campaign_log QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
          execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST) = 1)
    WHERE status = 'finished' AND group_id IS NOT NULL AND execute_start_time IS NOT NULL
), newest AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM user_profile
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST,
                               education DESC NULLS LAST, phone DESC NULLS LAST) = 1
), users AS (
    SELECT user_id, coalesce(sex, '?none') || '|' || coalesce(education, '?none') || '|' || coalesce(CAST(floor(age / 10) AS VARCHAR), '?') AS kind,
           CASE WHEN length(digits) = 13 AND digits LIKE '86%' THEN substr(digits, 3) ELSE digits END AS phone FROM newest
), opens AS (
    SELECT DISTINCT CASE WHEN length(digits) = 13 AND digits LIKE '86%' THEN substr(digits, 3) ELSE digits END AS phone, log_time
    FROM (SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS digits, log_time FROM phone_log WHERE action = 'push_open')
), people AS (
    SELECT c.activity_id, m.user_id, u.kind, bool_or(m.group_id IS NOT DISTINCT FROM c.group_id) AS aimed
    FROM campaigns c JOIN membership m ON m.dt = c.dt JOIN users u ON u.user_id = m.user_id AND length(u.phone) = 11
    GROUP BY c.activity_id, m.user_id, u.kind
), openers AS (
    SELECT DISTINCT c.activity_id, u.user_id
    FROM campaigns c JOIN opens o ON o.log_time >= c.start AND o.log_time < c.start + INTERVAL 72 HOUR JOIN users u ON u.phone = o.phone
), kinds AS (
    SELECT p.activity_id, p.kind, count(*) FILTER (aimed) AS matched, count(o.user_id) FILTER (aimed) AS opened,
           count(*) FILTER (NOT aimed) AS others, count(o.user_id) FILTER (NOT aimed) AS others_opened
    FROM people p LEFT JOIN openers o ON o.activity_id = p.activity_id AND o.user_id = p.user_id GROUP BY p.activity_id, p.kind
)
SELECT activity_id, CAST(sum(matched) AS BIGINT) AS matched, CAST(sum(opened) AS BIGINT) AS opened, sum(matched * others_opened / others) AS expected
FROM kinds WHERE matched > 0 AND others > 0 GROUP BY activity_id
