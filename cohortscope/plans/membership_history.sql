-- Membership periods: one row per (user, group) and maximal run of consecutive days.
WITH v AS (
    SELECT DISTINCT user_id, group_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day FROM membership WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
), i AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, group_id ORDER BY day) AS INTEGER) AS island
    FROM v
)
SELECT user_id, group_id, min(day) AS valid_from, max(day) AS valid_to,
       CAST(max(day) - min(day) + 1 AS INTEGER) AS days
FROM i GROUP BY user_id, group_id, island
