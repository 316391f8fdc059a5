-- The ten databases with most noise-free hits.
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
t AS (SELECT lower(rtrim(DatabaseName)) AS k, min(DatabaseName) AS DatabaseName, sum(Hits)::BIGINT AS Hits FROM legit GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY Hits DESC, k) AS INTEGER) AS rank, DatabaseName, Hits
FROM t ORDER BY Hits DESC, k LIMIT 10
