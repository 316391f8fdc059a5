-- Raw rows whose statement text contains DELETE FROM, ignoring case.
SELECT * FROM trans_audit WHERE contains(lower(TextData), 'delete from')
