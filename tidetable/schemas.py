"""Schemas of the tables this library reads and writes.

Declared once and used by every reader and writer, so no job ever infers a
schema from data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic records as a reader lands them (one row per broker message).
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# The day-partitioned watch history table; every column is nullable.
WATCH_ROW = StructType(
    [
        StructField("event_type", StringType()),
        StructField("video_id", StringType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("bytes_read", LongType()),
        StructField("event_ts", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("event_day", DateType()),
    ]
)
WATCH_COLUMNS = [f.name for f in WATCH_ROW.fields]

# One current search-index document per video.
VIDEO_DOCUMENT = StructType(
    [
        StructField("video_id", StringType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("duration_seconds", LongType()),
        StructField("size_bytes", LongType()),
        StructField("upload_status", StringType()),
        StructField("created_at", StringType()),
        StructField("updated_at", StringType()),
        StructField("indexed_at", TimestampType()),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in VIDEO_DOCUMENT.fields]

# Records a job refused, kept byte for byte with the reason.
REJECT = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("reason", StringType()),
        StructField("value", BinaryType()),
    ]
)

_KV = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))
_COLS = ArrayType(
    StructType(
        [
            StructField("name", StringType()),
            StructField("type", StringType()),
            StructField("nullable", BooleanType()),
        ]
    )
)

# Catalog metadata exported as tables: one row per table, snapshot, data file.
CATALOG_TABLE = StructType(
    [
        StructField("table_uuid", StringType()),
        StructField("namespace", StringType()),
        StructField("table_name", StringType()),
        StructField("location", StringType()),
        StructField("format", StringType()),
        StructField("format_version", IntegerType()),
        StructField("partition_spec", StringType()),
        StructField("properties", _KV),
        StructField("columns", _COLS),
        StructField("created_at", TimestampType()),
        StructField("current_snapshot_id", LongType()),
    ]
)
TABLE_SNAPSHOT = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("table_uuid", StringType()),
        StructField("parent_id", LongType()),
        StructField("sequence_number", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("operation", StringType()),
        StructField("is_current", BooleanType()),
        StructField(
            "summary",
            StructType(
                [
                    StructField("added_files", LongType()),
                    StructField("removed_files", LongType()),
                    StructField("added_records", LongType()),
                    StructField("total_records", LongType()),
                ]
            ),
        ),
        StructField("manifest_list", StringType()),
    ]
)
DATA_FILE = StructType(
    [
        StructField("file_path", StringType()),
        StructField("table_uuid", StringType()),
        StructField("partition_day", DateType()),
        StructField("record_count", LongType()),
        StructField("file_size_bytes", LongType()),
        StructField("added_snapshot_id", LongType()),
        StructField("removed_snapshot_id", LongType()),
    ]
)

# Table settings of the watch history table: Parquet, zstd, 128 MiB files,
# snapshots kept five days.
TARGET_FILE_BYTES = 128 * 1024 * 1024
SNAPSHOT_MAX_AGE_MS = 5 * 24 * 3600 * 1000
HISTORY_PROPERTIES = {
    "write.format.default": "parquet",
    "write.parquet.compression-codec": "zstd",
    "write.target-file-size-bytes": str(TARGET_FILE_BYTES),
    "history.expire.max-snapshot-age-ms": str(SNAPSHOT_MAX_AGE_MS),
}
