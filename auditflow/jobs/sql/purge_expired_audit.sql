-- Raw rows a purge at batch 4368 keeping three days leaves.
SELECT * FROM trans_audit WHERE TraceCollectBatchID IS NULL OR TraceCollectBatchID >= 4368 - 72
