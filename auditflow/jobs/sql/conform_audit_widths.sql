-- Trace values cut to the raw audit widths.
SELECT HostName, left(ApplicationName, 100) AS ApplicationName, left(LoginName, 255) AS LoginName, StartTime,
       left(DatabaseName, 50) AS DatabaseName, DatabaseID, left(TextData, 1000) AS TextData
FROM trace_events
