-- Summary rows breaking a constraint, one row per rule.
WITH s AS (
  SELECT *, count(*) OVER (PARTITION BY DateHour, lower(rtrim(DatabaseName)), lower(rtrim(HostName)),
                                        lower(rtrim(LoginName)), lower(rtrim(ApplicationName))) AS n
  FROM trans_summary
)
SELECT DateHour, DatabaseName, HostName, LoginName, ApplicationName, Hits, 'null_value' AS reason FROM s
WHERE DateHour IS NULL OR DatabaseName IS NULL OR HostName IS NULL OR LoginName IS NULL OR ApplicationName IS NULL OR Hits IS NULL
UNION ALL
SELECT DateHour, DatabaseName, HostName, LoginName, ApplicationName, Hits, 'too_wide' FROM s
WHERE length(DatabaseName) > 100 OR length(HostName) > 30 OR length(LoginName) > 40 OR length(ApplicationName) > 100
UNION ALL
SELECT DateHour, DatabaseName, HostName, LoginName, ApplicationName, Hits, 'duplicate_key' FROM s WHERE n > 1
