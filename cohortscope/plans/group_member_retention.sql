-- Joins per group and days after, and how many of them are members on that day.
WITH p AS (SELECT DISTINCT group_id, user_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day FROM membership WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL),
days AS (SELECT DISTINCT day FROM p),
j AS (SELECT * FROM p WHERE day - 1 IN (SELECT day FROM days) AND NOT EXISTS (
      SELECT 1 FROM p q WHERE q.group_id = p.group_id AND q.user_id = p.user_id AND q.day = p.day - 1))
SELECT j.group_id, CAST(d.day - j.day AS INTEGER) AS days_after, count(*) AS joined, count(q.user_id) AS stayed, count(q.user_id) / count(*) AS rate
FROM j JOIN days d ON d.day > j.day LEFT JOIN p q ON q.group_id = j.group_id AND q.user_id = j.user_id AND q.day = d.day GROUP BY ALL
