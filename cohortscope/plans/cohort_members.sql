-- Profile rows of users in any chosen group on the day, once per profile row.
SELECT user_id, sex, age, education
FROM user_profile
WHERE user_id IN (SELECT user_id FROM membership
                  WHERE dt = '20260317' AND group_key IN ('4102', '4200', '4217'))
