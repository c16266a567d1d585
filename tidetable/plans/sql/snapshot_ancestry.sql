-- Lineage of each current snapshot through parent links.
WITH RECURSIVE walk(table_uuid, snapshot_id, parent_id, depth) AS (
  SELECT table_uuid, snapshot_id, parent_id, 0 FROM table_snapshots WHERE is_current
  UNION ALL
  SELECT s.table_uuid, s.snapshot_id, s.parent_id, w.depth + 1
  FROM walk w JOIN table_snapshots s ON s.snapshot_id = w.parent_id)
SELECT table_uuid, snapshot_id, CAST(depth AS INTEGER) AS depth FROM walk
