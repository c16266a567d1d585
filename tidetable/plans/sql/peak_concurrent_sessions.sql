-- Per UTC day: sessions open on it, the most open at one instant, and the earliest such instant.
-- The count can only rise where a session starts, so midnights and starts are all the instants to look at.
WITH sessions AS (
  SELECT min(event_ts) AS started, max(event_ts) AS ended
  FROM watch_history WHERE session_id IS NOT NULL AND session_id <> '' GROUP BY user_id, session_id),
daily AS (
  SELECT unnest(generate_series(date_trunc('day', started), date_trunc('day', ended), INTERVAL 1 DAY)) AS midnight, started, ended
  FROM sessions),
instants AS (SELECT DISTINCT midnight, greatest(midnight, started) AS instant FROM daily
             UNION SELECT midnight, midnight FROM daily),
counts AS (
  SELECT i.midnight, i.instant, count(*) AS n FROM instants i
  JOIN daily d ON d.midnight = i.midnight AND d.started <= i.instant AND d.ended >= i.instant GROUP BY 1, 2),
peaks AS (
  SELECT midnight, instant, n, row_number() OVER (PARTITION BY midnight ORDER BY n DESC, instant) AS place FROM counts)
SELECT CAST(p.midnight AS DATE) AS day, (SELECT count(*) FROM daily d WHERE d.midnight = p.midnight) AS sessions,
       p.n AS peak_sessions, p.instant AS peak_at
FROM peaks p WHERE place = 1
