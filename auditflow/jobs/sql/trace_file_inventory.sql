-- Rows read, loaded, rejected and filtered, time range and late rows per trace file.
WITH t AS (
  SELECT TraceFile, StartTime,
         (EventClass = 114 AND DatabaseID >= 5
          AND (ApplicationName IS NULL OR lower(rtrim(ApplicationName)) NOT LIKE 'profiler - session 1')) AS cap,
         (HostName IS NOT NULL AND StartTime IS NOT NULL AND DatabaseName IS NOT NULL) AS comp,
         length(HostName) > 30 AS wide,
         StartTime < strptime(regexp_extract(TraceFile, '_(\d{8}_\d{2})_\d+\.trc$', 1), '%Y%m%d_%H') AS late
  FROM trace_events
)
SELECT TraceFile, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE coalesce(cap, false) AND comp AND NOT wide)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE coalesce(cap, false) AND comp AND wide)::BIGINT AS rows_rejected,
       (count(*) - count(*) FILTER (WHERE coalesce(cap, false) AND comp))::BIGINT AS rows_filtered,
       min(StartTime) AS first_start, max(StartTime) AS last_start,
       count(*) FILTER (WHERE late)::BIGINT AS late_rows
FROM t GROUP BY TraceFile
