-- Snapshots older than their table's age limit that are not current (clock 2026-12-01).
WITH expiring AS (
  SELECT s.table_uuid, s.snapshot_id, s.committed_at
  FROM table_snapshots s LEFT JOIN catalog_tables t ON t.table_uuid = s.table_uuid
  WHERE NOT s.is_current
    AND s.committed_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' - to_milliseconds(coalesce(
        TRY_CAST(list_extract(list_filter(t.properties, lambda p: p.key = 'history.expire.max-snapshot-age-ms'), 1).value AS BIGINT),
        432000000)))
SELECT table_uuid, snapshot_id, committed_at FROM expiring
