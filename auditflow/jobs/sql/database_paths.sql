-- Orders of two to five databases that at least three logins took without a pause of half an hour.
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
  SELECT lower(rtrim(LoginName)) AS k, lower(rtrim(DatabaseName)) AS d, DatabaseName AS n, StartTime AS t
  FROM e, p
  WHERE lower(rtrim(HostName)) <> lower(rtrim(m)) AND lower(rtrim(HostName)) <> lower(rtrim(l)) AND rtrim(LoginName) <> ''
),
names AS (SELECT d, min(n) AS n FROM r GROUP BY d),
u AS (SELECT DISTINCT k, d, t FROM r),
b AS (
  SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTE, true) AS rested, coalesce(d <> lag(d) OVER w, true) AS moved
  FROM u WINDOW w AS (PARTITION BY k ORDER BY t, d)
),
s AS (SELECT *, sum(rested::INT) OVER (PARTITION BY k ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS stretch FROM b),
v AS (SELECT k, stretch, n, row_number() OVER (PARTITION BY k, stretch ORDER BY t, d) AS i FROM s JOIN names USING (d) WHERE rested OR moved),
w AS (
  SELECT a.k, list(b.n ORDER BY b.i) AS path
  FROM v a, (SELECT unnest([2, 3, 4, 5]) AS long) l JOIN v b ON b.k = a.k AND b.stretch = a.stretch AND b.i BETWEEN a.i AND a.i + long - 1
  GROUP BY a.k, a.stretch, a.i, long
  HAVING count(*) = long
)
SELECT path, count(*)::BIGINT AS times, count(DISTINCT k)::BIGINT AS logins FROM w GROUP BY path HAVING count(DISTINCT k) >= 3
