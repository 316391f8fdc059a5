-- Raw rows of batch 4367.
SELECT * FROM trans_audit WHERE TraceCollectBatchID = 4367
