-- First and last hour, hits, active hours and hosts per login and database.
WITH p AS (
  SELECT (SELECT max(paramValue) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver') AS m,
         (SELECT left(max(paramValue), 100) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename') AS l
),
legit AS (
  SELECT s.DateHour, s.DatabaseName, s.HostName, s.LoginName, s.ApplicationName, s.Hits
  FROM trans_summary s, p
  WHERE lower(rtrim(s.DatabaseName)) NOT IN ('_dbaadmin', 'access_audit')
    AND lower(rtrim(s.HostName)) <> lower(rtrim(p.m))
    AND lower(rtrim(s.HostName)) <> lower(rtrim(p.l))
)
SELECT min(LoginName) AS LoginName, min(DatabaseName) AS DatabaseName, min(DateHour) AS first_hour, max(DateHour) AS last_hour,
       sum(Hits)::BIGINT AS hits, count(DISTINCT DateHour)::BIGINT AS active_hours,
       count(DISTINCT lower(rtrim(HostName)))::BIGINT AS hosts
FROM legit GROUP BY lower(rtrim(LoginName)), lower(rtrim(DatabaseName))
