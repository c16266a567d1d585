-- Rows stored more than once, equal in everything but ingested_at.
SELECT event_type, video_id, user_id, session_id, bytes_read, event_ts, count(*) AS copies,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM watch_history GROUP BY ALL HAVING count(*) >= 2
