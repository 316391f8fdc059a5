-- Stretches of hours without a summary row between two hours that have some.
WITH hours AS (SELECT DISTINCT DateHour FROM trans_summary WHERE DateHour IS NOT NULL),
following AS (SELECT DateHour, lead(DateHour) OVER (ORDER BY DateHour) AS next FROM hours)
SELECT DateHour + INTERVAL 1 HOUR AS first_hour, next - INTERVAL 1 HOUR AS last_hour,
       date_diff('hour', DateHour, next) - 1 AS hours
FROM following WHERE date_diff('hour', DateHour, next) > 1
