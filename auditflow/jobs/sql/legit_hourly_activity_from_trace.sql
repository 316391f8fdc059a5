-- Noise-free hourly activity of the pending trace files (hosts not cut or rejected).
WITH p AS (
  SELECT (SELECT max(paramValue) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver') AS m,
         (SELECT left(max(paramValue), 100) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename') AS l
),
g AS (
  SELECT date_trunc('hour', StartTime) AS DateHour, left(DatabaseName, 50) AS DatabaseName, HostName,
         right(coalesce(left(LoginName, 255), ''), 40) AS LoginName, coalesce(left(ApplicationName, 100), '') AS ApplicationName
  FROM trace_events
  WHERE EventClass = 114 AND DatabaseID >= 5
    AND (ApplicationName IS NULL OR lower(rtrim(ApplicationName)) NOT LIKE 'profiler - session 1')
    AND HostName IS NOT NULL AND StartTime IS NOT NULL AND DatabaseName IS NOT NULL
),
r AS (
  SELECT DateHour, min(DatabaseName) AS DatabaseName, min(HostName) AS HostName, min(LoginName) AS LoginName,
         min(ApplicationName) AS ApplicationName, count(*)::BIGINT AS Hits
  FROM g
  GROUP BY DateHour, lower(rtrim(DatabaseName)), lower(rtrim(HostName)), lower(rtrim(LoginName)), lower(rtrim(ApplicationName))
)
SELECT r.* FROM r, p
WHERE lower(rtrim(r.DatabaseName)) NOT IN ('_dbaadmin', 'access_audit')
  AND lower(rtrim(r.HostName)) <> lower(rtrim(p.m)) AND lower(rtrim(r.HostName)) <> lower(rtrim(p.l))
