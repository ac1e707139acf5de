-- Planned audience of every status row times 3.
SELECT activity_id, CAST(target_count AS BIGINT) * 3 AS scaled FROM campaign_log
