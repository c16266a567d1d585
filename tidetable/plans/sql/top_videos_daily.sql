-- The ten most started videos per day, ties broken by the smaller id.
SELECT event_day, CAST(rnk AS INTEGER) AS rank, video_id, starts FROM (
  SELECT event_day, video_id, starts,
         row_number() OVER (PARTITION BY event_day ORDER BY starts DESC, video_id) AS rnk
  FROM (SELECT event_day, video_id, count(*) AS starts FROM watch_history
        WHERE event_type IN ('watch.started', 'WATCH_STARTED') GROUP BY event_day, video_id))
WHERE rnk <= 10
