-- Distinct staff and active staff holding each role in each department.
WITH j AS (
    SELECT r.role_id, s.dep_id, s.id, s.user_status
    FROM staff_role r JOIN staff s ON r.user_id = s.id
)
SELECT j.role_id, j.dep_id, d.dep_name, count(DISTINCT j.id) AS holders,
       count(DISTINCT CASE WHEN j.user_status = 1 THEN j.id END) AS active_holders
FROM j LEFT JOIN department d ON j.dep_id = d.id
GROUP BY j.role_id, j.dep_id, d.dep_name
