-- Profile rows with 10 <= age < 20.
SELECT * FROM user_profile WHERE age >= 10 AND age < 20
