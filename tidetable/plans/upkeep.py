"""Table upkeep on the watch history table: provisioning and compaction.

Provisioning declares the table in the session catalog (namespace, schema,
day partitioning, properties) and is safe to repeat.

Compaction combines the small files of a day into files near the target size;
files that have that size already stay as they are. It can run as often as
wanted, while rows keep being appended. Files are chosen from their names and
sizes, and only the rows of those chosen are read. Repairs replace the files
of days that hold copies in the same way
(see :func:`tidetable.sinks.tables.replace_files`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable import schemas
from tidetable.runtime import apply_job_settings
from tidetable.sinks.tables import history_files, read_history, replace_files


def provision_tables(
    spark: SparkSession, location: str, namespace: str = "analytics", table: str = "watch_history"
) -> DataFrame:
    """Create the namespace and the watch history table unless they exist.

    An existing table is left alone, rows included. Returns the table's
    description as the catalog reports it.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in schemas.HISTORY_PROPERTIES.items())
    cols = ", ".join(
        f"{f.name} {f.dataType.simpleString().upper()}" for f in schemas.WATCH_ROW.fields
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {namespace}.{table} ({cols}) USING parquet "
        f"PARTITIONED BY (event_day) LOCATION '{location}' TBLPROPERTIES ({props})"
    )
    return spark.sql(f"DESCRIBE TABLE EXTENDED {namespace}.{table}")


def fingerprint(rows: DataFrame) -> DataFrame:
    """Per day: row count and the sum of 64-bit row hashes (order-free)."""
    h = F.xxhash64(*[F.col(c) for c in schemas.WATCH_COLUMNS]).cast("decimal(38,0)")
    return rows.groupBy("event_day").agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("hash_sum"))


def _same_rows(before: DataFrame, after: DataFrame) -> bool:
    found = [sorted(map(tuple, fingerprint(rows).collect())) for rows in (before, after)]
    return found[0] == found[1]


@dataclass
class CompactionResult:
    days: list
    files_before: int
    files_after: int


def compact_history(spark: SparkSession, table_path: str, target_bytes: int = schemas.TARGET_FILE_BYTES) -> CompactionResult:
    """Combine the small files of each day of the table at ``table_path``
    where that leaves fewer files."""
    apply_job_settings(spark)
    small = history_files(spark, table_path).where((F.col("length") < target_bytes) & F.col("event_day").isNotNull())
    days = small.groupBy("event_day").agg(F.count(F.lit(1)).alias("files"), F.ceil(F.sum("length") / target_bytes).cast("int").alias("out_files"))
    plan = days.where("files > out_files").collect()  # one row for each partition day
    if not plan:
        return CompactionResult([], 0, 0)
    # At most one row per partition day: a bounded, small broadcast.
    chosen = F.broadcast(spark.createDataFrame([(r["event_day"], r["out_files"]) for r in plan], "event_day date, out_files int"))
    part = F.pmod(F.xxhash64(*schemas.WATCH_COLUMNS), F.col("out_files"))
    parts = sum(r["out_files"] for r in plan)

    def combine(rows: DataFrame) -> DataFrame:
        return rows.join(chosen, "event_day").withColumn("_part", part).repartition(parts, "event_day", "_part")

    replace_files(spark, table_path, small.join(chosen, "event_day", "left_semi"), combine, _same_rows)
    return CompactionResult(sorted(r["event_day"] for r in plan), sum(r["files"] for r in plan), parts)


EVENT_COLUMNS = ["event_type", "video_id", "user_id", "session_id", "bytes_read", "event_ts"]


def repair_history(spark: SparkSession, table_path: str) -> list:
    """Remove the copies that crashed ingestion runs left in the table.

    Rows are copies if they differ in ``ingested_at`` only; the earliest
    stays. Only days with copies are rewritten, and readers switch to all of
    them in one step. Returns those days; none in a clean table.
    """
    apply_job_settings(spark)
    # Copies have the same event time, and so lie in the same day.
    copies = read_history(spark, table_path).groupBy("event_day", *EVENT_COLUMNS).count().where("count > 1")
    days = [r["event_day"] for r in copies.select("event_day").distinct().collect()]
    if not days:
        return []

    def once(rows: DataFrame) -> DataFrame:
        rows = rows.groupBy("event_day", *EVENT_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
        return rows.hint("rebalance", "event_day")

    def same_events(before: DataFrame, after: DataFrame) -> bool:
        return _same_rows(once(before), after)

    # Files of the few rows without an event time are in no day's folder.
    chosen = F.when(F.col("event_day").isNull(), F.lit(None in days)).otherwise(F.col("event_day").isin([d for d in days if d is not None]))
    replace_files(spark, table_path, history_files(spark, table_path).where(chosen), once, same_events)
    return sorted(days, key=lambda d: (d is not None, d))
