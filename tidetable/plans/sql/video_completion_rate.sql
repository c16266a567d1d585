-- Completions per start for videos with at least one start.
SELECT video_id, starts, completions, completions::DOUBLE / starts AS completion_rate FROM (
  SELECT video_id,
         count(*) FILTER (WHERE event_type IN ('watch.started', 'WATCH_STARTED')) AS starts,
         count(*) FILTER (WHERE event_type IN ('watch.completed', 'WATCH_COMPLETED')) AS completions
  FROM watch_history GROUP BY video_id)
WHERE starts > 0
