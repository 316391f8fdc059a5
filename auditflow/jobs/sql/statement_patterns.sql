-- Statement texts per database and pattern. Numbers are replaced twice, as neighbours share the character between them.
WITH s AS (
  SELECT *, CASE WHEN regexp_matches(TextData, '(?i)^exec sp_executesql N''')
                 THEN replace(regexp_extract(TextData, '(?is)^exec sp_executesql N''((?:[^'']|'''')*)', 1), '''''', '''')
                 ELSE TextData END AS q
  FROM trans_audit WHERE TextData IS NOT NULL
),
l AS (SELECT *, regexp_replace(q, '''(?:[^'']|'''')*(?:''|$)', '?', 'g') AS q1 FROM s),
n AS (SELECT *, regexp_replace(q1, '(^|[^0-9.\p{L}_@#$])[0-9][0-9.]*($|[^0-9.\p{L}_@#$])', '\1?\2', 'g') AS q2 FROM l),
m AS (SELECT *, regexp_replace(q2, '(^|[^0-9.\p{L}_@#$])[0-9][0-9.]*($|[^0-9.\p{L}_@#$])', '\1?\2', 'g') AS q3 FROM n),
p AS (
  SELECT *, regexp_replace(lower(trim(regexp_replace(q3, '[ \t\r\n]+', ' ', 'g'))), '\?( *, *\?)+', '?', 'g') AS pattern FROM m
)
SELECT min(DatabaseName) AS DatabaseName, pattern, count(*)::BIGINT AS events, count(DISTINCT lower(rtrim(LoginName)))::BIGINT AS logins,
       min(StartTime) AS first_seen, max(StartTime) AS last_seen
FROM p GROUP BY lower(rtrim(DatabaseName)), pattern
