-- Watch activity for videos the search index does not hold.
SELECT video_id, count(*) AS events, count(DISTINCT user_id) AS users, max(event_ts) AS last_ts
FROM watch_history WHERE video_id NOT IN (SELECT video_id FROM video_documents)
GROUP BY video_id
