-- Table partitions holding two or more small live files.
WITH membership AS (
  SELECT f.*, s.snapshot_id AS in_snapshot, s.is_current AS in_current
  FROM data_files f
  LEFT JOIN table_snapshots a ON a.snapshot_id = f.added_snapshot_id
  LEFT JOIN table_snapshots r ON r.snapshot_id = f.removed_snapshot_id
  JOIN table_snapshots s ON s.table_uuid = f.table_uuid
  WHERE (a.snapshot_id IS NULL OR a.sequence_number <= s.sequence_number)
    AND (f.removed_snapshot_id IS NULL OR (r.snapshot_id IS NOT NULL AND r.sequence_number > s.sequence_number))),
live AS (SELECT * FROM membership WHERE in_current)
SELECT table_uuid, partition_day, count(*) AS small_files, CAST(sum(file_size_bytes) AS BIGINT) AS small_bytes,
       CAST(sum(record_count) AS BIGINT) AS records
FROM live WHERE file_size_bytes < 134217728 GROUP BY table_uuid, partition_day HAVING count(*) >= 2
