-- Summary rows of ops_reporting inside 2024-03-01 .. 2024-03-08, or a placeholder without history.
WITH act AS (
  SELECT c.name, s.DateHour, s.DatabaseName, s.HostName, s.LoginName, s.ApplicationName, s.Hits
  FROM database_catalog c
  LEFT JOIN (SELECT *, 1 AS matched FROM trans_summary) s ON lower(rtrim(s.DatabaseName)) = lower(rtrim(c.name))
  WHERE (s.DateHour BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00'
         OR s.DateHour = TIMESTAMP '2024-03-08 00:00:00'
         OR s.matched IS NULL)
)
SELECT * FROM act WHERE lower(rtrim(name)) = 'ops_reporting'
