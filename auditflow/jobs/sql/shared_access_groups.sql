-- Databases linked through shared logins: each folded database's component, named by its smallest database.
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
pairs AS (SELECT DISTINCT lower(rtrim(DatabaseName)) AS db, lower(rtrim(LoginName)) AS login FROM legit),
edges AS (SELECT * FROM pairs WHERE login <> ''),
link AS (SELECT DISTINCT a.db AS a, b.db AS b FROM edges a JOIN edges b ON a.login = b.login),
reach AS (
  WITH RECURSIVE r(db, other) AS (
    SELECT DISTINCT db, db FROM pairs
    UNION
    SELECT r.db, link.b FROM r JOIN link ON r.other = link.a
  )
  SELECT db, min(other) AS group_id FROM r GROUP BY db
),
sizes AS (SELECT group_id, count(*) AS n FROM reach GROUP BY group_id),
logins AS (
  SELECT r.group_id, count(DISTINCT e.login) AS n FROM edges e JOIN reach r ON e.db = r.db GROUP BY r.group_id
)
SELECT r.db AS database, r.group_id, s.n::BIGINT AS group_databases, coalesce(l.n, 0)::BIGINT AS group_logins
FROM reach r JOIN sizes s USING (group_id) LEFT JOIN logins l USING (group_id)
