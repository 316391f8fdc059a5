-- Keys whose stored hits fall below the count of batch-stamped raw rows.
WITH g AS (
  SELECT date_trunc('hour', StartTime) AS DateHour, left(DatabaseName, 100) AS DatabaseName, left(HostName, 30) AS HostName,
         right(coalesce(LoginName, ''), 40) AS LoginName, left(coalesce(ApplicationName, ''), 100) AS ApplicationName,
         1 AS a, 0 AS s
  FROM trans_audit WHERE TraceCollectBatchID IS NOT NULL
  UNION ALL
  SELECT DateHour, DatabaseName, HostName, LoginName, ApplicationName, 0, Hits FROM trans_summary
),
k AS (
  SELECT DateHour, min(DatabaseName) AS DatabaseName, min(HostName) AS HostName, min(LoginName) AS LoginName,
         min(ApplicationName) AS ApplicationName, sum(a)::BIGINT AS audit_hits, sum(s)::BIGINT AS summary_hits
  FROM g
  GROUP BY DateHour, lower(rtrim(DatabaseName)), lower(rtrim(HostName)), lower(rtrim(LoginName)), lower(rtrim(ApplicationName))
)
SELECT * FROM k WHERE audit_hits > 0 AND summary_hits < audit_hits
