-- Non-system databases with no summary row at or after 2024-03-15.
SELECT c.name, c.state,
       (SELECT max(s.DateHour) FROM trans_summary s
        WHERE lower(rtrim(s.DatabaseName)) = lower(rtrim(c.name)) AND s.DateHour < TIMESTAMP '2024-03-15 00:00:00') AS last_hour
FROM database_catalog c
WHERE lower(rtrim(c.name)) NOT IN ('master', 'model', 'msdb', 'tempdb')
  AND NOT EXISTS (SELECT 1 FROM trans_summary s
                  WHERE lower(rtrim(s.DatabaseName)) = lower(rtrim(c.name)) AND s.DateHour >= TIMESTAMP '2024-03-15 00:00:00')
