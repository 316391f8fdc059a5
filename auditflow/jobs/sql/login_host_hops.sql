-- Each retained event with the same login's last earlier event on another host.
WITH p AS (
  SELECT (SELECT max(paramValue) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver') AS m,
         (SELECT left(max(paramValue), 100) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename') AS l
),
e AS (
  SELECT ID, LoginName, HostName, StartTime, lower(rtrim(LoginName)) AS k, lower(rtrim(HostName)) AS h
  FROM trans_audit, p
  WHERE lower(rtrim(HostName)) <> lower(rtrim(m)) AND lower(rtrim(HostName)) <> lower(rtrim(l)) AND rtrim(LoginName) <> ''
),
u AS (SELECT k, h, StartTime AS t, min(HostName) AS n FROM e GROUP BY ALL),
d AS (SELECT DISTINCT k, h, t FROM u),
f AS (
  SELECT d.k, d.h, d.t, o.t AS from_time, o.n AS from_host
  FROM d JOIN u o ON o.k = d.k AND o.h <> d.h AND o.t < d.t
  QUALIFY row_number() OVER (PARTITION BY d.k, d.h, d.t ORDER BY o.t DESC, o.n) = 1
)
SELECT e.ID, e.LoginName, e.HostName, e.StartTime, f.from_host, f.from_time
FROM e LEFT JOIN f ON f.k = e.k AND f.h = e.h AND f.t = e.StartTime
