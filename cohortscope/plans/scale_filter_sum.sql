-- Planned audiences times 3: total, and count and sum of products above 10.
WITH p AS (SELECT CAST(target_count AS BIGINT) * 3 AS v FROM campaign_log WHERE target_count IS NOT NULL)
SELECT CAST(sum(v) AS BIGINT) AS total, count(*) FILTER (WHERE v > 10) AS kept,
       CAST(sum(v) FILTER (WHERE v > 10) AS BIGINT) AS kept_sum
FROM p
