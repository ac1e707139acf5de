-- Payments per campaign, each credited to the last campaign that targeted its phone.
WITH s AS (SELECT *, CAST(execute_start_time AS DATE) AS day, strftime(CAST(execute_start_time AS DATE), '%Y%m%d') AS dt
      FROM campaign_log QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
          execute_start_time DESC NULLS LAST, group_id DESC NULLS LAST) = 1), phones AS (
    SELECT user_id, p FROM (
        SELECT user_id, CASE WHEN length(d) = 13 AND starts_with(d, '86') THEN substr(d, 3) ELSE d END AS p FROM (
            SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM user_profile
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST,
                education DESC NULLS LAST, phone DESC NULLS LAST) = 1))
    WHERE length(p) = 11),
t AS (SELECT DISTINCT activity_id, execute_start_time AS start, p
      FROM s JOIN membership m ON m.dt = s.dt AND m.group_id = s.group_id JOIN phones USING (user_id) WHERE status = 'finished' AND s.group_id IS NOT NULL AND execute_start_time IS NOT NULL),
l AS (SELECT id, log_time, CASE WHEN length(d) = 13 AND starts_with(d, '86') THEN substr(d, 3) ELSE d END AS p
      FROM (SELECT row_number() OVER () AS id, log_time, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM phone_log WHERE action = 'pay')),
c AS (SELECT l.id, l.p, activity_id FROM l JOIN t ON l.p = t.p AND log_time >= start AND log_time < start + INTERVAL 72 HOURS
      QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY start DESC, activity_id DESC) = 1)
SELECT activity_id, count(*) AS pays, count(DISTINCT p) AS payers FROM c GROUP BY activity_id
