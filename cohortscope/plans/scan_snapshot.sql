-- Every membership row of one day, as stored.
SELECT user_id, group_id, group_key, dt, loaded_at FROM membership WHERE dt = '20260317'
