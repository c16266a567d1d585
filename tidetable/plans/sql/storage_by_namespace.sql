-- Tables and live files, records and bytes per namespace.
WITH membership AS (
  SELECT f.*, s.snapshot_id AS in_snapshot, s.is_current AS in_current
  FROM data_files f
  LEFT JOIN table_snapshots a ON a.snapshot_id = f.added_snapshot_id
  LEFT JOIN table_snapshots r ON r.snapshot_id = f.removed_snapshot_id
  JOIN table_snapshots s ON s.table_uuid = f.table_uuid
  WHERE (a.snapshot_id IS NULL OR a.sequence_number <= s.sequence_number)
    AND (f.removed_snapshot_id IS NULL OR (r.snapshot_id IS NOT NULL AND r.sequence_number > s.sequence_number))),
live AS (SELECT * FROM membership WHERE in_current)
SELECT t.namespace, count(DISTINCT t.table_uuid) AS tables, count(l.file_path) AS files,
       CAST(coalesce(sum(l.record_count), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(l.file_size_bytes), 0) AS BIGINT) AS bytes
FROM catalog_tables t LEFT JOIN live l ON l.table_uuid = t.table_uuid GROUP BY t.namespace
