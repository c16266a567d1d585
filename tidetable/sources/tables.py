"""Readers for the input tables, each with its declared schema.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet``. A declared schema means no inference pass and a
stable plan; Parquet column pruning and filter pushdown still apply to
whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidetable import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def watch_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of the watch topic."""
    return read_table(spark, tables_dir, "watch_messages", schemas.TOPIC_RECORD)


def video_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of the video topic."""
    return read_table(spark, tables_dir, "video_messages", schemas.TOPIC_RECORD)


def watch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned watch history table."""
    return read_table(spark, tables_dir, "watch_history", schemas.WATCH_ROW)


def video_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search-index documents before the change log is applied."""
    return read_table(spark, tables_dir, "video_documents", schemas.VIDEO_DOCUMENT)


def catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_tables", schemas.CATALOG_TABLE)


def table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_snapshots", schemas.TABLE_SNAPSHOT)


def data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "data_files", schemas.DATA_FILE)
