-- Role assignments of staff by (badge, gender), by badge and by gender.
WITH j AS (SELECT s.badge_no, s.gender FROM staff_role r JOIN staff s ON r.user_id = s.id)
SELECT 'badge_gender' AS level, badge_no, gender, count(*) AS cnt FROM j GROUP BY badge_no, gender
UNION ALL
SELECT 'badge', badge_no, NULL, count(*) FROM j GROUP BY badge_no
UNION ALL
SELECT 'gender', NULL, gender, count(*) FROM j GROUP BY gender
