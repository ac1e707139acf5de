-- Phones of chosen users that no excluded user has.
WITH phones AS (
    SELECT user_id, p FROM (
        SELECT user_id, CASE WHEN length(d) = 13 AND starts_with(d, '86') THEN substr(d, 3) ELSE d END AS p FROM (
            SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM user_profile
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, sex DESC NULLS LAST, age DESC NULLS LAST,
                education DESC NULLS LAST, phone DESC NULLS LAST) = 1))
    WHERE length(p) = 11),
u AS (SELECT user_id, bool_or(group_key IN ('4102', '4200', '4217')) AS chosen, bool_or(group_key = 'churn_risk') AS barred
      FROM membership WHERE dt = '20260317' AND group_key IS NOT NULL GROUP BY user_id)
SELECT p AS phone, min(user_id) FILTER (chosen) AS user_id, count(*) FILTER (chosen) AS users
FROM u JOIN phones USING (user_id) GROUP BY p HAVING bool_or(chosen) AND NOT bool_or(barred)
