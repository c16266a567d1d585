-- Exact distinct viewers per UTC day.
SELECT event_day, count(DISTINCT user_id) AS users FROM watch_history GROUP BY event_day
