-- The summary with the counts of all batches below 4344, and the counts of each later batch.
WITH g AS (
  SELECT TraceCollectBatchID AS b, date_trunc('hour', StartTime) AS DateHour, left(DatabaseName, 100) AS DatabaseName, left(HostName, 30) AS HostName,
         right(coalesce(LoginName, ''), 40) AS LoginName, left(coalesce(ApplicationName, ''), 100) AS ApplicationName, 1 AS Hits
  FROM trans_audit WHERE TraceCollectBatchID IS NOT NULL
),
u AS (
  SELECT NULL::BIGINT AS batch_id, * FROM trans_summary
  UNION ALL
  SELECT CASE WHEN b >= 4344 THEN b END, * EXCLUDE (b) FROM g
)
SELECT batch_id, DateHour, min(DatabaseName) AS DatabaseName, min(HostName) AS HostName, min(LoginName) AS LoginName,
       min(ApplicationName) AS ApplicationName, sum(Hits)::BIGINT AS Hits
FROM u
GROUP BY batch_id, DateHour, lower(rtrim(DatabaseName)), lower(rtrim(HostName)), lower(rtrim(LoginName)), lower(rtrim(ApplicationName))
