-- Days on which a group's size is more than five times its usual distance away from its median for the weekday.
WITH valid AS (
    SELECT DISTINCT dt, group_id, user_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day FROM membership
    WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
), days AS (SELECT DISTINCT dt, day FROM valid),
firsts AS (SELECT group_id, min(day) AS first_day FROM valid GROUP BY group_id),
sizes AS (
    SELECT d.dt, d.day, f.group_id, count(v.user_id) AS members
    FROM firsts f JOIN days d ON d.day >= f.first_day LEFT JOIN valid v ON v.group_id = f.group_id AND v.day = d.day GROUP BY d.dt, d.day, f.group_id
), usual AS (SELECT *, median(members) OVER (PARTITION BY group_id, dayofweek(day)) AS expected FROM sizes),
spreads AS (SELECT *, median(abs(members - expected)) OVER (PARTITION BY group_id) AS spread FROM usual)
SELECT dt, group_id, members, expected, spread FROM spreads WHERE abs(members - expected) > 5 * spread
