-- Rows, ID range and time range per batch.
SELECT TraceCollectBatchID AS batch_id, count(*)::BIGINT AS rows, min(ID) AS first_id, max(ID) AS last_id,
       min(StartTime) AS first_start, max(StartTime) AS last_start
FROM trans_audit GROUP BY 1
