-- Phones that log in, then open a push, then pay, each step at most seven days after the one before.
WITH rows_ AS (
    SELECT CASE WHEN length(digits) = 13 AND digits LIKE '86%' THEN substr(digits, 3) ELSE digits END AS phone, log_time, action
    FROM (SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS digits, log_time, action FROM phone_log WHERE action IN ('login', 'push_open', 'pay'))
), valid AS (SELECT DISTINCT * FROM rows_ WHERE length(phone) = 11 AND log_time IS NOT NULL),
one AS (SELECT phone, log_time FROM valid WHERE action = 'login'),
two AS (SELECT v.phone, v.log_time FROM valid v WHERE action = 'push_open' AND EXISTS (
    SELECT 1 FROM one WHERE one.phone = v.phone AND one.log_time < v.log_time AND one.log_time >= v.log_time - INTERVAL 7 DAY)),
three AS (SELECT v.phone, v.log_time FROM valid v WHERE action = 'pay' AND EXISTS (
    SELECT 1 FROM two WHERE two.phone = v.phone AND two.log_time < v.log_time AND two.log_time >= v.log_time - INTERVAL 7 DAY)),
counts AS (
    SELECT CAST(1 AS INTEGER) AS step, 'login' AS action, count(DISTINCT phone) AS phones FROM one UNION ALL
    SELECT 2, 'push_open', count(DISTINCT phone) FROM two UNION ALL
    SELECT 3, 'pay', count(DISTINCT phone) FROM three
)
SELECT step, action, phones, CAST(phones AS DOUBLE) / nullif(lag(phones) OVER (ORDER BY step), 0) AS rate FROM counts
