-- Opened pushes and every finished campaign run that reached the phone in the 72 hours before.
WITH runs AS (
    SELECT DISTINCT activity_id, group_id, execute_start_time FROM campaign_log
    WHERE status = 'finished' AND activity_id IS NOT NULL AND group_id IS NOT NULL AND execute_start_time IS NOT NULL
), current_phones AS (
    SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM user_profile
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST,
                               education DESC NULLS LAST, phone DESC NULLS LAST) = 1
), owners AS (
    SELECT user_id, CASE WHEN length(digits) = 13 AND digits LIKE '86%' THEN substr(digits, 3) ELSE digits END AS phone FROM current_phones
), opens AS (
    SELECT DISTINCT CASE WHEN length(digits) = 13 AND digits LIKE '86%' THEN substr(digits, 3) ELSE digits END AS phone, log_time
    FROM (SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS digits, log_time FROM phone_log WHERE action = 'push_open')
)
SELECT DISTINCT r.activity_id, r.group_id, r.execute_start_time, w.phone, o.log_time
FROM runs r
JOIN membership m ON m.group_id = r.group_id AND m.dt = strftime(r.execute_start_time, '%Y%m%d')
JOIN owners w ON w.user_id = m.user_id AND length(w.phone) = 11
JOIN opens o ON o.phone = w.phone AND o.log_time >= r.execute_start_time AND o.log_time < r.execute_start_time + INTERVAL 72 HOUR
