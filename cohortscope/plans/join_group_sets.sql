-- Each chosen user's group-id set next to each of their profile rows.
WITH sets AS (
    SELECT user_id,
           list_sort(coalesce(list(DISTINCT group_id) FILTER (WHERE group_id IS NOT NULL), [])) AS group_ids
    FROM membership
    WHERE dt = '20260317' AND group_key IN ('4102', '4200', '4217')
    GROUP BY user_id
)
SELECT s.user_id, s.group_ids, p.sex, p.education, p.age
FROM sets s JOIN user_profile p ON s.user_id = p.user_id
