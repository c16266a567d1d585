-- Offsets present, missing and landed twice per topic partition.
WITH per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM (
    SELECT topic, "partition", "offset" FROM watch_messages
    UNION ALL SELECT topic, "partition", "offset" FROM video_messages)
  GROUP BY ALL)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE n > 1) AS landed_twice
FROM per_offset GROUP BY topic, "partition"
