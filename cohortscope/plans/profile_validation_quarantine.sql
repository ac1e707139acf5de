-- Profile rows that break at least one rule, with their ascending reasons.
WITH r AS (
    SELECT user_id, updated_at, list_sort(list_filter([
        CASE WHEN age IS NULL THEN 'age_null' END,
        CASE WHEN age < 1 OR age > 120 THEN 'age_range' END,
        CASE WHEN education IS NULL THEN 'education_null' END,
        CASE WHEN phone IS NOT NULL AND (CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END) IS NULL THEN 'phone_invalid' END,
        CASE WHEN phone IS NULL THEN 'phone_null' END,
        CASE WHEN sex IS NULL THEN 'sex_null' END,
        CASE WHEN sex IS NOT NULL AND lower(trim(sex)) NOT IN ('m', 'f', 'male', 'female', '男', '女')
             THEN 'sex_unknown' END], lambda x: x IS NOT NULL)) AS reasons
    FROM user_profile
)
SELECT user_id, updated_at, reasons FROM r WHERE len(reasons) > 0
