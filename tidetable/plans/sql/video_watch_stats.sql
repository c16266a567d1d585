-- Starts, completions, events, bytes and distinct viewers per video.
SELECT video_id,
       count(*) FILTER (WHERE event_type IN ('watch.started', 'WATCH_STARTED')) AS starts,
       count(*) FILTER (WHERE event_type IN ('watch.completed', 'WATCH_COMPLETED')) AS completions,
       count(*) AS events, CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes,
       count(DISTINCT user_id) AS viewers
FROM watch_history GROUP BY video_id
