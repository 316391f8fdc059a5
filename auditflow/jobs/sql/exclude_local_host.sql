-- Summary rows not sent by the audited instance; empty when the parameter is missing.
SELECT * FROM trans_summary
WHERE lower(rtrim(HostName)) <> (SELECT lower(rtrim(left(max(paramValue), 100))) FROM audit_params WHERE lower(rtrim(paramName)) = 'sqlinstancename')
