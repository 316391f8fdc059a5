-- Trace rows, cut to the audit widths, that would break a raw audit constraint; one row per rule.
WITH c AS (
  SELECT HostName, left(ApplicationName, 100) AS ApplicationName, left(LoginName, 255) AS LoginName, StartTime,
         left(DatabaseName, 50) AS DatabaseName, DatabaseID, left(TextData, 1000) AS TextData, TraceFile
  FROM trace_events
)
SELECT *, 'host_null' AS reason FROM c WHERE HostName IS NULL
UNION ALL SELECT *, 'host_too_long' FROM c WHERE length(HostName) > 30
UNION ALL SELECT *, 'start_null' FROM c WHERE StartTime IS NULL
UNION ALL SELECT *, 'database_null' FROM c WHERE DatabaseName IS NULL
UNION ALL SELECT *, 'database_id_null' FROM c WHERE DatabaseID IS NULL
