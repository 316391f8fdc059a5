-- Names stored in several spellings that compare equal, per table and column.
WITH v AS (
  SELECT 'trace_events' AS table_name, 'DatabaseName' AS column_name, DatabaseName AS v FROM trace_events
  UNION ALL SELECT 'trace_events', 'HostName', HostName FROM trace_events
  UNION ALL SELECT 'trace_events', 'LoginName', LoginName FROM trace_events
  UNION ALL SELECT 'trace_events', 'ApplicationName', ApplicationName FROM trace_events
  UNION ALL SELECT 'trans_audit', 'DatabaseName', DatabaseName FROM trans_audit
  UNION ALL SELECT 'trans_audit', 'HostName', HostName FROM trans_audit
  UNION ALL SELECT 'trans_audit', 'LoginName', LoginName FROM trans_audit
  UNION ALL SELECT 'trans_audit', 'ApplicationName', ApplicationName FROM trans_audit
  UNION ALL SELECT 'trans_summary', 'DatabaseName', DatabaseName FROM trans_summary
  UNION ALL SELECT 'trans_summary', 'HostName', HostName FROM trans_summary
  UNION ALL SELECT 'trans_summary', 'LoginName', LoginName FROM trans_summary
  UNION ALL SELECT 'trans_summary', 'ApplicationName', ApplicationName FROM trans_summary
)
SELECT table_name, column_name, lower(rtrim(v)) AS folded, list_sort(list_distinct(list(v))) AS spellings, count(*)::BIGINT AS rows
FROM v WHERE v IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT v) >= 2
