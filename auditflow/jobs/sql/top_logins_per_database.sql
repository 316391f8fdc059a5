-- Logins ranked three or better by hits within each database.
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
),
t AS (
  SELECT lower(rtrim(DatabaseName)) AS k, min(DatabaseName) AS DatabaseName, min(LoginName) AS LoginName, sum(Hits)::BIGINT AS Hits
  FROM legit GROUP BY 1, lower(rtrim(LoginName))
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY k ORDER BY Hits DESC) AS INTEGER) AS rank FROM t)
SELECT DatabaseName, LoginName, Hits, rank FROM r WHERE rank <= 3
