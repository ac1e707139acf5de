-- Good membership rows collapsed to one row per (dt, user, group, key) with the earliest load time.
SELECT dt, user_id, group_id, group_key, min(loaded_at) AS loaded_at
FROM membership
WHERE group_id IS NOT NULL AND group_key IS NOT NULL
  AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
GROUP BY dt, user_id, group_id, group_key
