-- Stages of campaigns by status and next status, with the median hours between them.
WITH d AS (SELECT DISTINCT activity_id, updated_at, status FROM campaign_log),
b AS (SELECT * FROM d QUALIFY lag(status) OVER (PARTITION BY activity_id ORDER BY updated_at, status) IS DISTINCT FROM status),
n AS (SELECT status, lead(status) OVER w AS next_status, date_diff('microsecond', updated_at, lead(updated_at) OVER w) / 3600000000 AS hours
      FROM b WINDOW w AS (PARTITION BY activity_id ORDER BY updated_at, status))
SELECT status, next_status, count(*) AS stages, median(hours) AS median_hours FROM n GROUP BY ALL
