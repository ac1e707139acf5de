-- Events, distinct valid phones and invalid-phone rows per (day, action).
WITH l AS (SELECT *, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np FROM phone_log)
SELECT CAST(log_time AS DATE) AS day, action, count(*) AS events, count(DISTINCT np) AS phones,
       count(*) FILTER (WHERE np IS NULL) AS invalid
FROM l GROUP BY CAST(log_time AS DATE), action
