-- Batch 4367 counted per hour and folded names.
WITH g AS (
  SELECT date_trunc('hour', StartTime) AS DateHour, left(DatabaseName, 100) AS DatabaseName, left(HostName, 30) AS HostName,
         right(coalesce(LoginName, ''), 40) AS LoginName, left(coalesce(ApplicationName, ''), 100) AS ApplicationName
  FROM trans_audit
  WHERE TraceCollectBatchID = 4367
)
SELECT DateHour, min(DatabaseName) AS DatabaseName, min(HostName) AS HostName, min(LoginName) AS LoginName,
       min(ApplicationName) AS ApplicationName, count(*)::BIGINT AS Hits
FROM g
GROUP BY DateHour, lower(rtrim(DatabaseName)), lower(rtrim(HostName)), lower(rtrim(LoginName)), lower(rtrim(ApplicationName))
