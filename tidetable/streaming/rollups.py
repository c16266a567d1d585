"""Event-time rollups fed by the ingestion stream.

A rollup stream reads the rows the ingestion stream appends to the history
table (a file stream over the table folder) and, per micro-batch, writes a
partial result for just that batch's rows: counts per window, or the
sessions found among the batch's rows. The final result merges the partials:
counts add up, and session fragments that lie within the inactivity gap of
each other join into one session.

This keeps no per-window state in the query and needs no watermark, so a
row arriving weeks late still lands in its window, and the state does not
grow with the history. Each batch adds its partials in one commit; a
replayed batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidetable.plans.history_jobs import SESSION_GAP_MICROS, merge_fragments, sessionize
from tidetable.schemas import WATCH_ROW
from tidetable.sinks.commits import COMMIT, write_once
from tidetable.sinks.tables import folder_exists
from tidetable.streaming.progress import stream_id

ROLLUP = "rollup"


def window_counts(rows: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """Events and bytes per (tumbling window, video), windows aligned to the
    UTC epoch."""
    return (
        rows.groupBy(F.window("event_ts", duration).alias("w"), "video_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("long").alias("bytes"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "video_id",
            "events",
            "bytes",
        )
    )


def merge_window_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "window_end", "video_id").agg(
        F.sum("events").cast("long").alias("events"), F.sum("bytes").cast("long").alias("bytes")
    )


def sliding_counts(rows: DataFrame, duration: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Events per (sliding window, event type); each row counts in every
    window that holds it."""
    return rows.groupBy(F.window("event_ts", duration, slide).alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), "event_type", "events")


def merge_sliding_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "event_type").agg(
        F.sum("events").cast("long").alias("events")
    )


def session_fragments(rows: DataFrame) -> DataFrame:
    """Inactivity sessions among one batch's rows."""
    return sessionize(rows.where(F.col("user_id").isNotNull()))


def merge_session_fragments(partials: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Join fragments closer than the gap into whole sessions."""
    named = {"session_start": "_start", "session_end": "_end"}
    return merge_fragments(partials.withColumnsRenamed(named), gap_micros)


def start_rollup_stream(
    spark: SparkSession,
    history_path: str,
    partials_path: str,
    checkpoint: str,
    rollup: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream the history table's new files and add ``rollup`` of each
    micro-batch to the partials."""
    # The folders of appends add a column to the files of the table.
    reader = spark.readStream.schema(StructType([*WATCH_ROW.fields, StructField(COMMIT, StringType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(history_path).drop(COMMIT)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partials = rollup(batch).write.option("compression", "zstd")
        write_once(batch.sparkSession, partials_path, partials.parquet, (f"{ROLLUP}-{stream_id(spark, checkpoint)}", batch_id))

    writer = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .outputMode("append")
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_partials(spark: SparkSession, partials_path: str, rollup: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The partials that ``rollup`` has written so far; none before the first
    micro-batch."""
    schema = rollup(spark.createDataFrame([], WATCH_ROW)).schema
    if not folder_exists(spark, partials_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(partials_path).select(*schema.names)
