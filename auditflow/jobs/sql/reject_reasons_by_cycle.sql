-- Trace rows an import would not load, per cycle hour and first failed rule.
WITH t AS (
  SELECT strptime(regexp_extract(TraceFile, '_(\d{8}_\d{2})_\d+\.trc$', 1), '%Y%m%d_%H') AS cycle_hour,
         CASE
           WHEN NOT coalesce(EventClass = 114 AND DatabaseID >= 5
                             AND (ApplicationName IS NULL OR lower(rtrim(ApplicationName)) NOT LIKE 'profiler - session 1'), false)
             THEN 'not_captured'
           WHEN HostName IS NULL OR StartTime IS NULL OR DatabaseName IS NULL THEN 'incomplete'
           WHEN length(HostName) > 30 THEN 'host_too_long'
         END AS reason
  FROM trace_events
)
SELECT cycle_hour, reason, count(*)::BIGINT AS rows FROM t WHERE reason IS NOT NULL GROUP BY 1, 2
