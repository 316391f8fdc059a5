-- Object-access events on user databases without the first profiler session.
SELECT HostName, TextData, ApplicationName, DatabaseID, LoginName, DatabaseName, SPID, StartTime
FROM trace_events
WHERE EventClass = 114 AND DatabaseID >= 5
  AND (ApplicationName IS NULL OR lower(rtrim(ApplicationName)) NOT LIKE 'profiler - session 1')
