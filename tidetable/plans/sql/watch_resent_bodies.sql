-- Bodies stored byte-identical at two or more distinct records.
WITH recs AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM watch_messages WHERE value IS NOT NULL)
SELECT value, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM recs GROUP BY value HAVING count(*) >= 2
