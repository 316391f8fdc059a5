-- Presence and validity of each documented parameter.
WITH d(paramName) AS (VALUES ('Transaction_Audit_path'), ('MaxFileSizeMB'), ('MaxFileCount'), ('SQLInstanceName'), ('MonitoringServer')),
v AS (SELECT lower(paramName) AS k, max(paramValue) AS paramValue FROM audit_params GROUP BY 1)
SELECT d.paramName, v.k IS NOT NULL AS present, v.paramValue,
       coalesce(v.k IS NOT NULL AND length(trim(v.paramValue)) > 0
                AND (d.paramName NOT IN ('MaxFileSizeMB', 'MaxFileCount')
                     OR (regexp_full_match(trim(v.paramValue), '\+?[0-9]+') AND TRY_CAST(trim(v.paramValue) AS DECIMAL(38, 0)) >= 1)),
                false) AS valid
FROM d LEFT JOIN v ON lower(d.paramName) = v.k
