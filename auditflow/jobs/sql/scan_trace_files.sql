-- Every landed trace row.
SELECT * FROM trace_events
