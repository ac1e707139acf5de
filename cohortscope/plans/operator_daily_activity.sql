-- Groups per operator per day and the rolling seven-day total.
WITH d AS (
    SELECT operate_user_id, CAST(created AS DATE) AS day, count(*) AS groups
    FROM group_log WHERE created IS NOT NULL
    GROUP BY operate_user_id, CAST(created AS DATE)
)
SELECT operate_user_id, day, groups,
       CAST(sum(groups) OVER (PARTITION BY operate_user_id ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM d
