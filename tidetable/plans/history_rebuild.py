"""Rebuilding the watch history after faults of its ingestion.

The topic says which rows there should be, the progress log which of them
were taken and when. Each rebuild is a generation of the table, a folder
that appears by one rename. Readers take the newest one, so they see the old
history or the new one, never a part of either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.functions.isotime import utc_day
from tidetable.operators.watch import ACCEPTED
from tidetable.plans.ingest import validated_records
from tidetable.plans.ingest_health import takes
from tidetable.runtime import apply_job_settings, processing_clock, run_folder
from tidetable.schemas import WATCH_COLUMNS
from tidetable.sinks.commits import write_folder
from tidetable.sinks.tables import folder_exists
from tidetable.sources import tables as src

RECORD_COLUMNS = ["partition", "offset", *WATCH_COLUMNS, "replayed"]


def rebuilt_rows(records: DataFrame, ranges: DataFrame, clock) -> DataFrame:
    """One history row for each accepted record that is due.

    ``ranges`` (partition, start_offset, end_offset, ingested_at) took some
    records, maybe more than once: those keep the earliest ingestion time.
    Records that were skipped are replayed at ``clock``. Those from the last
    offset taken of their partition on still wait, and give no row.
    """
    rows = validated_records(records, clock).where(F.col("outcome") == ACCEPTED).drop("ingested_at", "event_day", "outcome", "value")
    taken = takes(ranges, records.select("partition", "offset")).groupBy("partition", "offset").agg(F.min("ingested_at").alias("_taken"))
    ends = ranges.groupBy("partition").agg(F.max("end_offset").alias("_end"))
    rows = rows.join(taken, ["partition", "offset"], "left").join(ends, "partition").where("_taken is not null or _end > offset")
    rows = rows.withColumn("replayed", F.col("_taken").isNull()).withColumn("ingested_at", F.coalesce("_taken", clock))
    rows = rows.withColumn("event_ts", F.when(F.col("from_clock"), F.col("ingested_at")).otherwise(F.col("event_ts")))
    return rows.withColumn("event_day", utc_day(F.col("event_ts"))).select(*RECORD_COLUMNS)


def _generation(spark: SparkSession, path: str) -> int:
    """Number of the newest generation of a table; 0 if it has none."""
    number = 0
    while folder_exists(spark, f"{path}/generation-{number + 1}"):
        number += 1
    return number


def publish_history(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Make ``rows`` the whole history at ``path``, in one step. Earlier
    generations stay until the table's owner removes their files. Only one
    rebuild may work on a table at a time."""
    rows = rows.hint("rebalance", "event_day").sortWithinPartitions("event_day")
    writer = rows.write.option("compression", "zstd").partitionBy("event_day")
    write_folder(spark, f"{path}/generation-{_generation(spark, path) + 1}", writer.parquet)


def read_rebuilt(spark: SparkSession, path: str) -> DataFrame:
    """The newest generation of a rebuilt history."""
    return spark.read.parquet(f"{path}/generation-{_generation(spark, path)}").select(*RECORD_COLUMNS)


def watch_history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch history as it should be: each accepted record once, with
    those that ingestion left out replayed."""
    apply_job_settings(spark)
    ranges = spark.read.parquet(f"{tables_dir}/ingest_ranges.parquet")
    path = run_folder(spark, "rebuilt-history")
    publish_history(spark, rebuilt_rows(src.watch_messages(spark, tables_dir), ranges, processing_clock(spark)), path)
    return read_rebuilt(spark, path)
