-- Every indexed video with its starts, completions, events and bytes.
SELECT d.video_id, d.title, d.upload_status,
       CAST(coalesce(sum(CASE WHEN h.event_type IN ('watch.started', 'WATCH_STARTED') THEN 1 ELSE 0 END), 0) AS BIGINT) AS starts,
       CAST(coalesce(sum(CASE WHEN h.event_type IN ('watch.completed', 'WATCH_COMPLETED') THEN 1 ELSE 0 END), 0) AS BIGINT) AS completions,
       count(h.video_id) AS events, CAST(coalesce(sum(h.bytes_read), 0) AS BIGINT) AS bytes
FROM video_documents d LEFT JOIN watch_history h ON h.video_id = d.video_id
GROUP BY d.video_id, d.title, d.upload_status
