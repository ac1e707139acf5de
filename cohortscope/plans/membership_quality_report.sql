-- Per raw dt value: counts of the data problems in membership rows.
WITH m AS (
    SELECT *, coalesce(CASE WHEN regexp_full_match(dt, '[0-9]{8}') THEN CAST(try_strptime(dt, '%Y%m%d') AS DATE) END,
                       CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)) AS day
    FROM membership
), base AS (
    SELECT dt, count(*) AS "rows",
           count(*) FILTER (WHERE group_id IS NULL) AS null_group_id,
           count(*) FILTER (WHERE group_key IS NULL) AS null_group_key,
           count(*) FILTER (WHERE group_key IS NOT NULL
                            AND (trim(group_key) <> group_key OR starts_with(group_key, '0'))) AS odd_key,
           count(*) FILTER (WHERE loaded_at >= CAST(day + 2 AS TIMESTAMP)) AS late_rows
    FROM m GROUP BY dt
), d AS (SELECT DISTINCT dt, user_id, group_id, group_key, loaded_at FROM membership),
dist AS (SELECT dt, count(*) AS n FROM d GROUP BY dt),
red AS (
    SELECT dt, count(*) AS n FROM (
        SELECT dt FROM d GROUP BY dt, user_id, group_id, group_key HAVING count(*) >= 2) GROUP BY dt
), np AS (
    SELECT dt, count(*) AS n FROM (SELECT DISTINCT dt, user_id FROM membership) mm
    WHERE NOT EXISTS (SELECT 1 FROM user_profile p WHERE p.user_id = mm.user_id) GROUP BY dt
)
SELECT b.dt, b."rows", b."rows" - dist.n AS exact_repeats, coalesce(red.n, 0) AS redelivered,
       b.null_group_id, b.null_group_key, b.odd_key, b.late_rows, coalesce(np.n, 0) AS users_without_profile
FROM base b JOIN dist ON b.dt = dist.dt LEFT JOIN red ON b.dt = red.dt LEFT JOIN np ON b.dt = np.dt
