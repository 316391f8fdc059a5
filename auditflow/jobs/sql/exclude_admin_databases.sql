-- Summary rows of every database but the two admin ones.
SELECT * FROM trans_summary WHERE lower(rtrim(DatabaseName)) NOT IN ('_dbaadmin', 'access_audit')
