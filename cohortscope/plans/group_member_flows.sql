-- Users who left one group and joined another on a snapshot day whose previous calendar day has a snapshot too.
WITH v AS (
    SELECT DISTINCT CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, group_id, user_id FROM membership WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
), days AS (SELECT DISTINCT day FROM v WHERE day - 1 IN (SELECT day FROM v)),
gone AS (SELECT day + 1 AS day, user_id, group_id FROM v WHERE day + 1 IN (SELECT day FROM days)
         EXCEPT SELECT day, user_id, group_id FROM v),
come AS (SELECT day, user_id, group_id FROM v WHERE day IN (SELECT day FROM days)
         EXCEPT SELECT day + 1, user_id, group_id FROM v)
SELECT strftime(coalesce(g.day, c.day), '%Y%m%d') AS dt, g.group_id AS from_group, c.group_id AS to_group, count(*) AS users
FROM gone g FULL OUTER JOIN come c ON g.day = c.day AND g.user_id = c.user_id
GROUP BY ALL
