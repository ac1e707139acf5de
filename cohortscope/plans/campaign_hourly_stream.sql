-- Distinct campaigns per (hour of start time, business type).
SELECT date_trunc('hour', execute_start_time) AS window_start, business_type,
       count(DISTINCT activity_id) AS campaigns
FROM campaign_log WHERE execute_start_time IS NOT NULL
GROUP BY date_trunc('hour', execute_start_time), business_type
