-- Rows per batch and whether a purge at batch 4368 keeping one day deletes it.
SELECT TraceCollectBatchID AS batch_id, count(*)::BIGINT AS rows, coalesce(TraceCollectBatchID < 4368 - 24, false) AS expired
FROM trans_audit GROUP BY 1
