"""Watch ingestion as a Structured Streaming query.

Each micro-batch runs the batch ingestion job on the records that arrived:
accepted rows are appended to the history table and rejects to the
quarantine. Progress is the query's checkpoint; every output gets a batch in
one commit (see :mod:`tidetable.sinks.commits`), so a batch replayed after a
failure adds nothing, and streams with checkpoints of their own can append
to one table. Records landed twice are dropped, however far apart
they land, by the ranges of offsets taken so far
(:mod:`tidetable.streaming.offsets`).

No event-time watermark is used: a late event lands in its own day
partition, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidetable.plans.ingest import ingest_watch
from tidetable.sinks.tables import folder_exists
from tidetable.streaming.offsets import TakenOffsets
from tidetable.streaming.progress import stream_id

QUERY_NAME = "watch_ingest"


def start_watch_ingest(
    spark: SparkSession,
    records: DataFrame,
    history_path: str,
    quarantine_path: str,
    checkpoint: str,
    clock,
    available_now: bool = True,
    processing_time: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over streaming topic ``records``.

    ``available_now`` drains what is available in capped micro-batches and
    stops; otherwise the query runs on ``processing_time`` until stopped.
    The history table must exist. ``clock`` is the processing
    time stamped on rows (a Column such as ``current_timestamp()``, or a
    fixed instant for reproducible backfills). ``deduplicate=False`` keeps
    no offsets, for sources that never deliver a record twice,
    such as Spark's Kafka source, which reads each offset once per
    checkpoint; a landing folder can hold copies and needs it.
    """
    if not folder_exists(spark, history_path):
        raise FileNotFoundError(f"watch history table not found: {history_path}")
    taken = TakenOffsets(spark, f"{checkpoint}/taken_offsets") if deduplicate else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_watch(
            batch.sparkSession,
            taken.fresh(batch, batch_id) if taken else batch,
            history_path,
            quarantine_path,
            clock,
            batch=(f"{QUERY_NAME}-{stream_id(spark, checkpoint)}", batch_id),
        )

    writer = (
        records.writeStream.queryName(f"{QUERY_NAME}_{abs(hash(checkpoint)) % 10**8}")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
