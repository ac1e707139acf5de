-- Rows about the members of one group that go from each table, and rows that stay.
WITH erased AS (SELECT DISTINCT user_id FROM membership WHERE dt = '20260317' AND group_key = 'churn_risk'),
digits AS (SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM user_profile),
phones AS (SELECT user_id, CASE WHEN length(d) = 13 AND d LIKE '86%' THEN substr(d, 3) ELSE d END AS phone FROM digits),
theirs AS (SELECT phone FROM phones WHERE length(phone) = 11 GROUP BY phone HAVING bool_and(user_id IN (SELECT user_id FROM erased))),
log AS (SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM phone_log),
marks AS (
    SELECT 'membership' AS table_name, user_id IN (SELECT user_id FROM erased) AS gone FROM membership
    UNION ALL SELECT 'user_profile', user_id IN (SELECT user_id FROM erased) FROM user_profile
    UNION ALL SELECT 'phone_log', coalesce(CASE WHEN length(d) = 13 AND d LIKE '86%' THEN substr(d, 3) ELSE d END IN (SELECT phone FROM theirs), false) FROM log
)
SELECT table_name, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS kept FROM marks GROUP BY table_name
