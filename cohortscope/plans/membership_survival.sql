-- Kaplan-Meier estimate of the length of stays per group; stays whose beginning was not seen are left out.
WITH valid AS (
    SELECT DISTINCT group_id, user_id, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day FROM membership
    WHERE group_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
), days AS (SELECT DISTINCT day FROM valid),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY group_id, user_id ORDER BY day) AS INTEGER) AS run FROM valid),
stays AS (
    SELECT group_id, user_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM runs GROUP BY group_id, user_id, run
), seen AS (
    SELECT group_id, days, last_day + 1 IN (SELECT day FROM days) AS ended FROM stays WHERE first_day - 1 IN (SELECT day FROM days)
), ends AS (SELECT group_id, days, count(*) AS ended FROM seen WHERE ended GROUP BY group_id, days),
risk AS (
    SELECT e.group_id, e.days, count(*) AS at_risk, any_value(e.ended) AS ended
    FROM ends e JOIN seen s ON s.group_id = e.group_id AND s.days >= e.days GROUP BY e.group_id, e.days
)
SELECT group_id, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY group_id ORDER BY days) AS survival FROM risk
