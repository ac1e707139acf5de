-- The ten most active valid phones of each day, ties kept.
WITH c AS (
    SELECT CAST(log_time AS DATE) AS day, np AS phone, count(*) AS events
    FROM (SELECT *, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS np FROM phone_log) WHERE np IS NOT NULL
    GROUP BY CAST(log_time AS DATE), np
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY events DESC) AS INTEGER) AS rank FROM c)
SELECT day, phone, events, rank FROM r WHERE rank <= 10
