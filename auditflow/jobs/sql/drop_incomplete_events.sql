-- Trace rows with a host, a start time and a database name.
SELECT * FROM trace_events WHERE HostName IS NOT NULL AND StartTime IS NOT NULL AND DatabaseName IS NOT NULL
