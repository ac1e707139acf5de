-- Users who joined and left each group since the previous calendar day's snapshot.
WITH v AS (
    SELECT DISTINCT CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day, group_id, user_id FROM membership WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
), days AS (SELECT DISTINCT day FROM v),
d2 AS (SELECT day FROM days WHERE day - 1 IN (SELECT day FROM days)),
cur AS (SELECT day, group_id, user_id FROM v WHERE day IN (SELECT day FROM d2)),
prev AS (SELECT day + 1 AS day, group_id, user_id FROM v WHERE day + 1 IN (SELECT day FROM d2)),
j AS (
    SELECT coalesce(c.day, p.day) AS day, coalesce(c.group_id, p.group_id) AS group_id,
           c.user_id IS NOT NULL AS in_cur, p.user_id IS NOT NULL AS in_prev
    FROM cur c FULL OUTER JOIN prev p
      ON c.day = p.day AND c.group_id = p.group_id AND c.user_id = p.user_id
)
SELECT strftime(day, '%Y%m%d') AS dt, group_id,
       count(*) FILTER (WHERE in_cur) AS members,
       count(*) FILTER (WHERE in_cur AND NOT in_prev) AS joined,
       count(*) FILTER (WHERE in_prev AND NOT in_cur) AS "left"
FROM j GROUP BY day, group_id
