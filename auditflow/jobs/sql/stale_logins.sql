-- Logins whose last noise-free hour lies before 2024-03-01.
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
SELECT * FROM (
  SELECT min(LoginName) AS LoginName, max(DateHour) AS last_hour, count(DISTINCT lower(rtrim(DatabaseName)))::BIGINT AS databases, sum(Hits)::BIGINT AS hits
  FROM legit GROUP BY lower(rtrim(LoginName))
) WHERE last_hour < TIMESTAMP '2024-03-01 00:00:00'
