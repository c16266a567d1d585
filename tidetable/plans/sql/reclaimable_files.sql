-- Files held only by expiring snapshots (clock 2026-12-01).
WITH expiring AS (
  SELECT s.table_uuid, s.snapshot_id, s.committed_at
  FROM table_snapshots s LEFT JOIN catalog_tables t ON t.table_uuid = s.table_uuid
  WHERE NOT s.is_current
    AND s.committed_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' - to_milliseconds(coalesce(
        TRY_CAST(list_extract(list_filter(t.properties, lambda p: p.key = 'history.expire.max-snapshot-age-ms'), 1).value AS BIGINT),
        432000000))),
membership AS (
  SELECT f.*, s.snapshot_id AS in_snapshot, s.is_current AS in_current
  FROM data_files f
  LEFT JOIN table_snapshots a ON a.snapshot_id = f.added_snapshot_id
  LEFT JOIN table_snapshots r ON r.snapshot_id = f.removed_snapshot_id
  JOIN table_snapshots s ON s.table_uuid = f.table_uuid
  WHERE (a.snapshot_id IS NULL OR a.sequence_number <= s.sequence_number)
    AND (f.removed_snapshot_id IS NULL OR (r.snapshot_id IS NOT NULL AND r.sequence_number > s.sequence_number))),
live AS (SELECT * FROM membership WHERE in_current)
SELECT DISTINCT m.table_uuid, m.file_path, m.file_size_bytes FROM membership m
WHERE m.in_snapshot IN (SELECT snapshot_id FROM expiring)
  AND m.file_path NOT IN (SELECT file_path FROM membership
                          WHERE in_snapshot NOT IN (SELECT snapshot_id FROM expiring))
