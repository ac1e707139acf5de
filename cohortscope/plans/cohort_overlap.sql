-- Shared members and Jaccard similarity of pairs of groups with at least 100 members on the day.
WITH p AS (SELECT DISTINCT user_id, group_id FROM membership WHERE dt = '20260317' AND group_id IS NOT NULL),
s AS (SELECT group_id, count(*) AS size FROM p GROUP BY group_id HAVING count(*) >= 100),
k AS (SELECT p.* FROM p JOIN s ON p.group_id = s.group_id),
sh AS (
    SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared
    FROM k a JOIN k b ON a.user_id = b.user_id AND a.group_id < b.group_id
    GROUP BY a.group_id, b.group_id
)
SELECT sh.group_a, sh.group_b, sa.size AS size_a, sb.size AS size_b, sh.shared,
       sh.shared / (sa.size + sb.size - sh.shared) AS jaccard
FROM sh JOIN s sa ON sh.group_a = sa.group_id JOIN s sb ON sh.group_b = sb.group_id
