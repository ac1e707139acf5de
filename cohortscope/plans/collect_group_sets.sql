-- Each chosen user's ascending distinct non-NULL group ids.
SELECT user_id,
       list_sort(coalesce(list(DISTINCT group_id) FILTER (WHERE group_id IS NOT NULL), [])) AS group_ids,
       CAST(len(coalesce(list(DISTINCT group_id) FILTER (WHERE group_id IS NOT NULL), [])) AS INTEGER) AS n_groups
FROM membership
WHERE dt = '20260317' AND group_key IN ('4102', '4200', '4217')
GROUP BY user_id
