-- Distinct members per (dt, group_key as stored).
SELECT dt, group_key, count(DISTINCT user_id) AS members FROM membership GROUP BY dt, group_key
