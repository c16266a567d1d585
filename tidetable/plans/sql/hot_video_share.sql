-- Per day the most watched video and its share of the day's events.
WITH per_video AS (SELECT event_day, video_id, count(*) AS n FROM watch_history GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY event_day) AS events,
                  row_number() OVER (PARTITION BY event_day ORDER BY n DESC, video_id) AS rnk
           FROM per_video)
SELECT event_day, video_id AS top_video, n AS top_events, CAST(events AS BIGINT) AS events,
       n::DOUBLE / events AS share
FROM ranked WHERE rnk = 1
