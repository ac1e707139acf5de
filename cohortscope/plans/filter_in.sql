-- Groups of type 1 or 2 created since the cutoff.
SELECT * FROM group_log WHERE created >= TIMESTAMP '2026-01-01 00:00:00' AND group_type IN (1, 2)
