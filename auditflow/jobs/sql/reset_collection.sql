-- Row counts after a reset: raw and summary tables empty, parameters unchanged.
SELECT 'trans_audit' AS table_name, 0::BIGINT AS row_count
UNION ALL SELECT 'trans_summary', 0::BIGINT
UNION ALL SELECT 'audit_params', count(*)::BIGINT FROM audit_params
