-- Hits, logins and databases per application and day.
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
SELECT min(ApplicationName) AS ApplicationName, CAST(DateHour AS DATE) AS day, sum(Hits)::BIGINT AS hits,
       count(DISTINCT lower(rtrim(LoginName)))::BIGINT AS logins, count(DISTINCT lower(rtrim(DatabaseName)))::BIGINT AS databases
FROM legit GROUP BY lower(rtrim(ApplicationName)), 2
