-- Column, snapshot and live file counts per catalog table.
WITH membership AS (
  SELECT f.*, s.snapshot_id AS in_snapshot, s.is_current AS in_current
  FROM data_files f
  LEFT JOIN table_snapshots a ON a.snapshot_id = f.added_snapshot_id
  LEFT JOIN table_snapshots r ON r.snapshot_id = f.removed_snapshot_id
  JOIN table_snapshots s ON s.table_uuid = f.table_uuid
  WHERE (a.snapshot_id IS NULL OR a.sequence_number <= s.sequence_number)
    AND (f.removed_snapshot_id IS NULL OR (r.snapshot_id IS NOT NULL AND r.sequence_number > s.sequence_number))),
live AS (SELECT * FROM membership WHERE in_current)
SELECT t.namespace, t.table_name, t.format, CAST(len(t.columns) AS INTEGER) AS column_count,
       CASE WHEN t.format <> 'parquet' THEN (SELECT count(*) FROM table_snapshots s WHERE s.table_uuid = t.table_uuid) END AS snapshots,
       CASE WHEN t.format <> 'parquet' THEN (SELECT count(*) FROM live l WHERE l.table_uuid = t.table_uuid) END AS live_files,
       CASE WHEN t.format <> 'parquet' THEN (SELECT CAST(coalesce(sum(record_count), 0) AS BIGINT) FROM live l WHERE l.table_uuid = t.table_uuid) END AS live_records,
       CASE WHEN t.format <> 'parquet' THEN (SELECT CAST(coalesce(sum(file_size_bytes), 0) AS BIGINT) FROM live l WHERE l.table_uuid = t.table_uuid) END AS live_bytes
FROM catalog_tables t
