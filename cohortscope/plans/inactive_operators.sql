-- Active staff with no group created and no campaign started since the cutoff.
SELECT id, user_name, dep_id FROM staff s
WHERE user_status = 1
  AND NOT EXISTS (SELECT 1 FROM group_log g
                  WHERE g.operate_user_id = s.id AND g.created >= TIMESTAMP '2026-01-01 00:00:00')
  AND NOT EXISTS (SELECT 1 FROM campaign_log c
                  WHERE c.operate_user_id = s.id AND c.execute_start_time >= TIMESTAMP '2026-01-01 00:00:00')
