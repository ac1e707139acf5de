-- Membership rows of the chosen keys on the day, key kept.
SELECT group_key, user_id, group_id FROM membership
WHERE dt = '20260317' AND group_key IN ('4102', '4200', '4217')
