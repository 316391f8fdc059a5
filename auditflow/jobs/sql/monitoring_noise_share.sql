-- Share of each database's hits sent by the monitoring server and the local instance.
WITH p AS (
  SELECT (SELECT max(paramValue) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver') AS m,
         (SELECT left(max(paramValue), 100) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename') AS l
),
t AS (
  SELECT min(DatabaseName) AS DatabaseName, sum(Hits)::BIGINT AS total_hits,
         sum(CASE WHEN coalesce(lower(rtrim(HostName)) = lower(rtrim(p.m)), false) THEN Hits ELSE 0 END)::BIGINT AS monitoring_hits,
         sum(CASE WHEN coalesce(lower(rtrim(HostName)) = lower(rtrim(p.l)), false) THEN Hits ELSE 0 END)::BIGINT AS local_hits
  FROM trans_summary, p GROUP BY lower(rtrim(DatabaseName))
)
SELECT *, CASE WHEN total_hits <> 0 THEN (monitoring_hits + local_hits)::DOUBLE / total_hits END AS noise_share FROM t
