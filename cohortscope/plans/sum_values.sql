-- Sum of planned audiences.
SELECT CAST(sum(target_count) AS BIGINT) AS total FROM campaign_log
