-- Chosen membership rows joined back to the chosen users' profiles.
SELECT m.user_id, m.group_id, p.sex, p.age, p.education
FROM membership m JOIN user_profile p ON m.user_id = p.user_id
WHERE m.dt = '20260317' AND m.group_key IN ('4102', '4200', '4217')
