-- Loadable rows of every pending file numbered after the largest stored ID, in start-time order.
WITH loaded AS (
  SELECT HostName, left(ApplicationName, 100) AS ApplicationName, left(LoginName, 255) AS LoginName, StartTime,
         left(DatabaseName, 50) AS DatabaseName, DatabaseID, left(TextData, 1000) AS TextData
  FROM trace_events
  WHERE EventClass = 114 AND DatabaseID >= 5
    AND (ApplicationName IS NULL OR lower(rtrim(ApplicationName)) NOT LIKE 'profiler - session 1')
    AND HostName IS NOT NULL AND StartTime IS NOT NULL AND DatabaseName IS NOT NULL
    AND length(HostName) <= 30
)
SELECT (SELECT coalesce(max(ID), 0) FROM trans_audit)
       + row_number() OVER (ORDER BY StartTime NULLS FIRST, HostName NULLS FIRST, ApplicationName NULLS FIRST,
                                     LoginName NULLS FIRST, DatabaseName NULLS FIRST, DatabaseID NULLS FIRST,
                                     TextData NULLS FIRST) AS ID,
       HostName, ApplicationName, LoginName, StartTime, DatabaseName, DatabaseID, TextData
FROM loaded
