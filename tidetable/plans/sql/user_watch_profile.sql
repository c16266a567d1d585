-- Per viewer: events, client sessions, videos, bytes, first and last event.
SELECT user_id, count(*) AS events,
       count(DISTINCT CASE WHEN session_id <> '' THEN session_id END) AS sessions,
       count(DISTINCT video_id) AS videos, CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM watch_history GROUP BY user_id
