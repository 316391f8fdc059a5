-- Hits and active hours for every subset of day, database, login and host.
WITH p AS (
  SELECT (SELECT max(paramValue) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver') AS m,
         (SELECT left(max(paramValue), 100) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename') AS l
),
legit AS (
  SELECT s.DateHour, s.Hits, CAST(s.DateHour AS DATE) AS day,
         min(s.DatabaseName) OVER (PARTITION BY lower(rtrim(s.DatabaseName))) AS d,
         min(s.LoginName) OVER (PARTITION BY lower(rtrim(s.LoginName))) AS u,
         min(s.HostName) OVER (PARTITION BY lower(rtrim(s.HostName))) AS h
  FROM trans_summary s, p
  WHERE lower(rtrim(s.DatabaseName)) NOT IN ('_dbaadmin', 'access_audit')
    AND lower(rtrim(s.HostName)) <> lower(rtrim(p.m))
    AND lower(rtrim(s.HostName)) <> lower(rtrim(p.l))
)
SELECT day, d AS DatabaseName, u AS LoginName, h AS HostName, sum(Hits)::BIGINT AS Hits, count(DISTINCT DateHour)::BIGINT AS hours
FROM legit
GROUP BY CUBE (day, d, u, h)
HAVING count(*) > 0
