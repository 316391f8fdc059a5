-- How long each database has been idle, and the chance that it stays so for a day, from the gaps of all databases.
WITH p AS (
  SELECT (SELECT max(paramValue) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver') AS m,
         (SELECT left(max(paramValue), 100) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename') AS l
),
u AS (
  SELECT lower(rtrim(s.DatabaseName)) AS k, s.DateHour AS t, min(s.DatabaseName) AS n
  FROM trans_summary s, p
  WHERE lower(rtrim(s.DatabaseName)) NOT IN ('_dbaadmin', 'access_audit')
    AND lower(rtrim(s.HostName)) <> lower(rtrim(p.m))
    AND lower(rtrim(s.HostName)) <> lower(rtrim(p.l))
  GROUP BY ALL
),
f AS (SELECT date_diff('hour', lag(t) OVER (PARTITION BY k ORDER BY t), t) AS g FROM u QUALIFY g IS NOT NULL),
i AS (SELECT min(n) AS n, max(t) AS t, date_diff('hour', max(t), (SELECT max(t) FROM u)) AS g FROM u GROUP BY k),
a AS (SELECT g, 1 AS f FROM f UNION ALL SELECT g, 0 FROM i),
c AS (SELECT g, sum(f) AS f, (SELECT count(*) FROM a b WHERE b.g >= a.g) AS r FROM a GROUP BY g),
s AS (
  SELECT i.n, i.t, i.g,
         (SELECT coalesce(product(1 - f / r), 1) FROM c WHERE c.g <= i.g) AS now,
         (SELECT coalesce(product(1 - f / r), 1) FROM c WHERE c.g <= i.g + 24) AS later
  FROM i
)
SELECT n AS DatabaseName, t AS last_hour, g::BIGINT AS idle_hours, CASE WHEN now <> 0 THEN later / now END AS idle_chance FROM s
