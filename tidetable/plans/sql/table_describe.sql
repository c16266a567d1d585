-- Columns of analytics.watch_history with its table-level facts.
SELECT t.location, t.partition_spec, t.properties,
       CASE WHEN t.format <> 'parquet' THEN (SELECT count(*) FROM table_snapshots s WHERE s.table_uuid = t.table_uuid) END AS snapshots,
       CAST(c.pos AS INTEGER) AS position, c.col.name AS column_name, c.col.type AS column_type, c.col.nullable AS nullable
FROM catalog_tables t,
     (SELECT generate_subscripts(columns, 1) AS pos, unnest(columns) AS col, table_uuid FROM catalog_tables) c
WHERE c.table_uuid = t.table_uuid AND t.namespace = 'analytics' AND t.table_name = 'watch_history'
