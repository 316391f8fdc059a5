-- Trace rows identical in every column, with their count.
SELECT EventClass, HostName, ApplicationName, LoginName, StartTime, DatabaseName, DatabaseID, TextData, SPID, TraceFile,
       count(*)::BIGINT AS copies
FROM trace_events
GROUP BY ALL
HAVING count(*) > 1
