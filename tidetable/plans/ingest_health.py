"""Checks of the watch ingestion against its progress log.

The log holds ranges of offsets per micro-batch. Ranges and records meet
through blocks of offsets, an equality join, and are compared within them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.runtime import apply_job_settings
from tidetable.sources import tables as src

BLOCK_OFFSETS = 4096


def _block(offset):
    return F.floor(offset / BLOCK_OFFSETS)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return src.watch_messages(spark, tables_dir).select("partition", "offset", "timestamp").distinct()


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/ingest_ranges.parquet")


def takes(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each record that a range takes, with the columns of both."""
    blocks = F.sequence(_block(F.col("start_offset")), _block(F.col("end_offset") - 1))
    ranges = ranges.where("start_offset < end_offset").withColumn("_block", F.explode(blocks))
    records = records.withColumn("_block", _block(F.col("offset")))
    return ranges.join(records, ["partition", "_block"]).where("offset >= start_offset and offset < end_offset").drop("_block")


def watch_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch, the seconds between broker time and ingest clock of
    the records it took."""
    ranges = _ranges(spark, tables_dir)
    lag = (F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / 1_000_000
    taken = takes(ranges, _records(spark, tables_dir)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.min(lag).alias("min_lag"), F.avg(lag).alias("mean_lag"), F.max(lag).alias("max_lag")
    )
    batches = ranges.groupBy("batch_id").agg(F.max("ingested_at").alias("ingested_at"))
    return batches.join(taken, "batch_id", "left").select(
        "batch_id", "ingested_at", F.coalesce("records", F.lit(0)).cast("long").alias("records"), "min_lag", "mean_lag", "max_lag"
    )


def watch_ingest_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that ingestion left out or took more than once. Records
    behind the last offset taken of their partition are not due yet."""
    ranges, records = _ranges(spark, tables_dir), _records(spark, tables_dir)
    times = takes(ranges, records).groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("times"))
    ends = ranges.groupBy("partition").agg(F.max("end_offset").alias("_end"))
    found = records.join(times, ["partition", "offset"], "left").join(ends, "partition", "left")
    found = found.withColumn("times", F.coalesce("times", F.lit(0)).cast("long"))
    return found.where("times > 1 or (times = 0 and _end > offset)").select("partition", "offset", "timestamp", "times")
