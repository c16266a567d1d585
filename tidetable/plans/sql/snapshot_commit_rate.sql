-- Commits, appends and added records and files per table and UTC day.
SELECT table_uuid, CAST(committed_at AS DATE) AS commit_day, count(*) AS commits,
       count(*) FILTER (WHERE operation = 'append') AS appends,
       CAST(coalesce(sum(summary.added_records), 0) AS BIGINT) AS added_records,
       CAST(coalesce(sum(summary.added_files), 0) AS BIGINT) AS added_files
FROM table_snapshots GROUP BY ALL
