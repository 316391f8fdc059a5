-- Most databases each login used within ten minutes, and the earliest window with as many.
WITH p AS (
  SELECT (SELECT max(paramValue) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver') AS m,
         (SELECT left(max(paramValue), 100) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename') AS l
),
e AS (
  SELECT HostName, LoginName, DatabaseName, StartTime FROM trans_audit
  UNION ALL
  SELECT HostName, left(LoginName, 255), left(DatabaseName, 50), StartTime
  FROM trace_events
  WHERE EventClass = 114 AND DatabaseID >= 5
    AND (ApplicationName IS NULL OR lower(rtrim(ApplicationName)) NOT LIKE 'profiler - session 1')
    AND HostName IS NOT NULL AND StartTime IS NOT NULL AND DatabaseName IS NOT NULL
    AND length(HostName) <= 30
),
r AS (
  SELECT lower(rtrim(LoginName)) AS k, LoginName, lower(rtrim(DatabaseName)) AS d, StartTime AS t
  FROM e, p
  WHERE lower(rtrim(HostName)) <> lower(rtrim(m)) AND lower(rtrim(HostName)) <> lower(rtrim(l)) AND rtrim(LoginName) <> ''
),
u AS (SELECT DISTINCT k, d, t FROM r),
c AS (
  SELECT a.k, a.t, count(DISTINCT b.d) AS n
  FROM (SELECT DISTINCT k, t FROM u) a JOIN u b ON a.k = b.k AND b.t >= a.t AND b.t < a.t + INTERVAL 10 MINUTE
  GROUP BY a.k, a.t
),
w AS (SELECT k, n, t FROM c QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, t) = 1)
SELECT min(LoginName) AS LoginName, any_value(n)::BIGINT AS peak_databases, any_value(w.t) AS peak_start, count(DISTINCT d)::BIGINT AS databases
FROM r JOIN w USING (k)
GROUP BY k
