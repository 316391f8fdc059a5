-- First and last hour, hits and active hours of every catalog database.
SELECT c.name, c.state, min(s.DateHour) AS first_hour, max(s.DateHour) AS last_hour, sum(s.Hits)::BIGINT AS total_hits,
       count(DISTINCT s.DateHour)::BIGINT AS active_hours
FROM database_catalog c LEFT JOIN trans_summary s ON lower(rtrim(s.DatabaseName)) = lower(rtrim(c.name))
GROUP BY c.name, c.state
