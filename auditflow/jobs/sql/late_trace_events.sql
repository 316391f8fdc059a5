-- Loaded rows whose hour lies before their file's cycle hour, per cycle and event hour.
WITH loaded AS (
  SELECT HostName, left(ApplicationName, 100) AS ApplicationName, left(LoginName, 255) AS LoginName, StartTime,
         left(DatabaseName, 50) AS DatabaseName, DatabaseID, left(TextData, 1000) AS TextData, TraceFile
  FROM trace_events
  WHERE EventClass = 114 AND DatabaseID >= 5
    AND (ApplicationName IS NULL OR lower(rtrim(ApplicationName)) NOT LIKE 'profiler - session 1')
    AND HostName IS NOT NULL AND StartTime IS NOT NULL AND DatabaseName IS NOT NULL
    AND length(HostName) <= 30
),
h AS (
  SELECT strptime(regexp_extract(TraceFile, '_(\d{8}_\d{2})_\d+\.trc$', 1), '%Y%m%d_%H') AS cycle_hour,
         date_trunc('hour', StartTime) AS event_hour
  FROM loaded
)
SELECT cycle_hour, event_hour, CAST(date_diff('hour', event_hour, cycle_hour) AS BIGINT) AS lag_hours, count(*)::BIGINT AS rows
FROM h WHERE event_hour < cycle_hour GROUP BY 1, 2
