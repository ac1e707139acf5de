-- Events per (hour of log_time, action).
SELECT date_trunc('hour', log_time) AS window_start, action, count(*) AS events
FROM phone_log GROUP BY date_trunc('hour', log_time), action
