-- Events, bytes, distinct viewers and videos per UTC day and event type.
SELECT event_day, event_type, count(*) AS events,
       CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes,
       count(DISTINCT user_id) AS users, count(DISTINCT video_id) AS videos
FROM watch_history GROUP BY event_day, event_type
