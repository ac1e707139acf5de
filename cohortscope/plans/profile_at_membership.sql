-- Every member of a day with the newest profile version written before the end of that day.
WITH members AS (
    SELECT DISTINCT dt, group_id, user_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day FROM membership
    WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
)
SELECT m.dt, m.group_id, m.user_id, p.sex, p.age, p.education, p.updated_at
FROM members m LEFT JOIN user_profile p ON p.user_id = m.user_id AND p.updated_at < m.day + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY m.dt, m.group_id, m.user_id ORDER BY p.updated_at DESC NULLS LAST, p.sex DESC NULLS LAST,
                           p.age DESC NULLS LAST, p.education DESC NULLS LAST, p.phone DESC NULLS LAST) = 1
