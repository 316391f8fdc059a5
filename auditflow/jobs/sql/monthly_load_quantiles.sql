-- Active hours and quantiles of hourly hits without monitoring noise, per database and month.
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
hourly AS (
  SELECT min(DatabaseName) AS DatabaseName, lower(rtrim(DatabaseName)) AS k, DateHour, sum(Hits)::BIGINT AS h
  FROM legit GROUP BY k, DateHour
)
SELECT min(DatabaseName) AS DatabaseName, date_trunc('month', DateHour)::DATE AS month, count(*)::BIGINT AS hours,
       quantile_disc(h, 0.5) AS p50, quantile_disc(h, 0.9) AS p90, quantile_disc(h, 0.99) AS p99
FROM hourly GROUP BY k, 2
