-- Inactivity sessions per viewer: a gap over 30 minutes starts a new one.
WITH ordered AS (
  SELECT user_id, event_ts, bytes_read,
         lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev_ts
  FROM watch_history WHERE user_id IS NOT NULL),
flagged AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR event_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes
FROM flagged GROUP BY user_id, session_no
