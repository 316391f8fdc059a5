-- Summary rows not sent by the monitoring server; empty when the parameter is missing.
SELECT * FROM trans_summary
WHERE lower(rtrim(HostName)) <> (SELECT lower(rtrim(max(paramValue))) FROM audit_params WHERE lower(rtrim(paramName)) = 'monitoringserver')
