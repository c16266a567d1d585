-- Largest partition day against the mean, per day-partitioned table.
WITH membership AS (
  SELECT f.*, s.snapshot_id AS in_snapshot, s.is_current AS in_current
  FROM data_files f
  LEFT JOIN table_snapshots a ON a.snapshot_id = f.added_snapshot_id
  LEFT JOIN table_snapshots r ON r.snapshot_id = f.removed_snapshot_id
  JOIN table_snapshots s ON s.table_uuid = f.table_uuid
  WHERE (a.snapshot_id IS NULL OR a.sequence_number <= s.sequence_number)
    AND (f.removed_snapshot_id IS NULL OR (r.snapshot_id IS NOT NULL AND r.sequence_number > s.sequence_number))),
live AS (SELECT * FROM membership WHERE in_current),
per_day AS (SELECT table_uuid, partition_day, sum(record_count) AS records FROM live
            WHERE partition_day IS NOT NULL GROUP BY ALL)
SELECT table_uuid, count(*) AS partitions, CAST(max(records) AS BIGINT) AS max_records,
       avg(records)::DOUBLE AS mean_records, max(records)::DOUBLE / avg(records) AS skew
FROM per_day GROUP BY table_uuid
