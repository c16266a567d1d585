-- Per (viewer, client session id): span, events, videos and bytes.
SELECT user_id, session_id, min(event_ts) AS started, max(event_ts) AS ended, count(*) AS events,
       count(DISTINCT video_id) AS videos, CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes
FROM watch_history WHERE session_id IS NOT NULL AND session_id <> ''
GROUP BY user_id, session_id
