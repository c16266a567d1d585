-- Events, bytes and distinct viewers per UTC hour.
SELECT date_trunc('hour', event_ts) AS hour, count(*) AS events,
       CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes, count(DISTINCT user_id) AS users
FROM watch_history GROUP BY 1
