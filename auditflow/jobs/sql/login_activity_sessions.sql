-- Runs of consecutive active hours per login.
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
h AS (
  SELECT lower(rtrim(LoginName)) AS k, DateHour, sum(Hits) AS hits FROM legit GROUP BY 1, 2
),
n AS (
  SELECT k, min(LoginName) AS LoginName FROM (SELECT lower(rtrim(LoginName)) AS k, LoginName FROM legit) GROUP BY k
),
r AS (
  SELECT k, DateHour, hits,
         epoch(DateHour) / 3600 - row_number() OVER (PARTITION BY k ORDER BY DateHour) AS run
  FROM h
)
SELECT n.LoginName, min(DateHour) AS session_start, max(DateHour) AS session_end, count(*)::BIGINT AS hours, sum(hits)::BIGINT AS hits
FROM r JOIN n USING (k)
GROUP BY n.LoginName, r.k, r.run
