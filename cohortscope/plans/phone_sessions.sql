-- Sessions per normalised phone, split by more than 30 minutes of silence.
WITH l AS (SELECT CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 11 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 13 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '86') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS phone, log_time, action FROM phone_log),
v AS (
    SELECT *, CASE WHEN lag(log_time) OVER (PARTITION BY phone ORDER BY log_time) IS NULL
                     OR log_time > lag(log_time) OVER (PARTITION BY phone ORDER BY log_time) + INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS is_start
    FROM l WHERE phone IS NOT NULL
), s AS (
    SELECT *, sum(is_start) OVER (PARTITION BY phone ORDER BY log_time, is_start DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM v
)
SELECT phone, min(log_time) AS session_start, max(log_time) AS session_end, count(*) AS events,
       count(DISTINCT action) AS actions
FROM s GROUP BY phone, sid
