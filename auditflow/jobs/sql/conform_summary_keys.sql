-- Raw audit names in summary key form.
SELECT ID, left(HostName, 30) AS HostName, left(coalesce(ApplicationName, ''), 100) AS ApplicationName,
       right(coalesce(LoginName, ''), 40) AS LoginName, StartTime, left(DatabaseName, 100) AS DatabaseName,
       DatabaseID, TextData, TraceCollectBatchID
FROM trans_audit
