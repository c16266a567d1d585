"""Video sync as a Structured Streaming query over the change topic.

The current documents are kept log-structured: the indexed documents as a
base, plus an append-only change log holding, per micro-batch, the last
accepted change of each video in that batch with its broker position
(deletes included, as tombstones). The current state is the latest change
per video across base and log, so it does not depend on how the input was
split into batches, and a replayed or late batch can never undo a later
change or bring back a deleted video. :func:`fold_changelog` reduces
the log to the last change per video.

Every output gets a batch in one commit, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidetable.operators.video import ORDER_COLUMNS, apply_changes, last_change_per_video, position
from tidetable.plans.video_jobs import INDEX_NAME, routed_records
from tidetable.runtime import freeze_clock
from tidetable.schemas import DOCUMENT_COLUMNS, VIDEO_DOCUMENT
from tidetable.sinks.commits import _fs_path, write_folder
from tidetable.sinks.feed import index_feed, write_feed
from tidetable.sinks.tables import append_rejects, folder_exists
from tidetable.streaming.offsets import TakenOffsets
from tidetable.streaming.progress import stream_id

QUERY_NAME = "video_sync"
FOLDED = "_folded"
STREAM = "stream="
# Batches in the log before it is folded.
FOLD_AFTER = 16

CHANGE = StructType(
    [
        StructField("video_id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("action", StringType()),
    ]
    + [f for f in VIDEO_DOCUMENT.fields if f.name != "video_id"]
)


def _numbered(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers of the sub-folders named ``<prefix><number>``."""
    if not folder_exists(spark, folder):
        return []
    fs, path = _fs_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(n[len(prefix) :]) for n in names if n.startswith(prefix))


def _folded_batches(spark: SparkSession, changelog_path: str) -> list[int]:
    folder = f"{changelog_path}/{FOLDED}"
    return [n for n in _numbered(spark, folder, "upto=") if folder_exists(spark, f"{folder}/upto={n}/_SUCCESS")]


def _logs(spark: SparkSession, changelog_path: str) -> list[str]:
    """The log itself, and those of streams that share its folder."""
    if not folder_exists(spark, changelog_path):
        return []
    fs, path = _fs_path(spark, changelog_path)
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return [changelog_path, *[f"{changelog_path}/{n}" for n in sorted(names) if n.startswith(STREAM)]]


def read_changelog(spark: SparkSession, changelog_path: str, without: tuple[str, int] | None = None) -> DataFrame:
    """The logged net changes of all streams (none when nothing was logged
    yet), but for one batch: its log and number."""
    changes = spark.createDataFrame([], CHANGE)
    for log in _logs(spark, changelog_path):
        changes = changes.unionByName(_read_log(spark, log, without[1] if without and without[0] == log else None))
    return changes


def _read_log(spark: SparkSession, changelog_path: str, without_batch: int | None = None) -> DataFrame:
    """The folded log of one stream and its batches since."""
    folded = [n for n in _folded_batches(spark, changelog_path) if without_batch is None or n < without_batch][-1:]
    since = folded[0] if folded else -1
    batches = [n for n in _numbered(spark, changelog_path, "batch_id=") if n > since and n != without_batch]
    paths = [f"{changelog_path}/{FOLDED}/upto={n}" for n in folded] + [f"{changelog_path}/batch_id={n}" for n in batches]
    if not paths:
        return spark.createDataFrame([], CHANGE)
    return spark.read.schema(CHANGE).parquet(*paths)


def current_documents(spark: SparkSession, base: DataFrame, changelog_path: str) -> DataFrame:
    """Documents now: the base with the latest logged change per video applied."""
    return apply_changes(base, last_change_per_video(read_changelog(spark, changelog_path)))


def fold_changelog(spark: SparkSession, changelog_path: str) -> None:
    """Reduce the log to the last change per video. Its broker position and
    deletes stay, so a late change can still not undo a later one. The files
    folded are left in place for their owner to remove."""
    batches = _numbered(spark, changelog_path, "batch_id=")
    if batches and batches[-1] not in _folded_batches(spark, changelog_path):
        net = last_change_per_video(_read_log(spark, changelog_path)).select(*CHANGE.names)
        net.write.mode("append").option("compression", "zstd").parquet(f"{changelog_path}/{FOLDED}/upto={batches[-1]}")


def sync_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    changelog_path: str,
    feed_path: str,
    quarantine_path: str,
    clock,
    stream: str | None = None,
) -> None:
    """Apply one micro-batch of change records. Batches are counted within
    their ``stream``, if several share the outputs."""
    routed = routed_records(batch, freeze_clock(spark, clock)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _apply_routed(spark, routed, batch_id, changelog_path, feed_path, quarantine_path, stream)
    finally:
        routed.unpersist()


def _apply_routed(spark, routed, batch_id, changelog_path, feed_path, quarantine_path, stream) -> None:
    own_log = f"{changelog_path}/{STREAM}{stream}" if stream else changelog_path
    batch = (f"{QUERY_NAME}-{stream or 'batch'}", batch_id)
    skipped = routed.where(F.col("action") == "skip")
    append_rejects(skipped.select("partition", "offset", "reason", "value"), quarantine_path, batch)

    accepted = routed.where(F.col("action") != "skip").select(
        *ORDER_COLUMNS, "action", *DOCUMENT_COLUMNS
    )
    net = last_change_per_video(accepted)
    # Changes logged by earlier batches; only a newer change reaches the feed.
    prior = read_changelog(spark, changelog_path, without=(own_log, batch_id))
    prior = prior.groupBy("video_id").agg(F.max(position()).alias("_prior"))
    effective = net.join(prior, "video_id", "left").where(
        F.col("_prior").isNull() | (position() > F.col("_prior"))
    )
    write_folder(spark, "{}/batch={}-{}".format(feed_path, *batch), lambda path: write_feed(index_feed(effective, INDEX_NAME), path))
    log = net.select(*CHANGE.names).write.option("compression", "zstd")
    write_folder(spark, f"{own_log}/batch_id={batch_id}", log.parquet)
    folded = _folded_batches(spark, own_log)
    if batch_id - (folded[-1] if folded else -1) >= FOLD_AFTER:
        fold_changelog(spark, own_log)


def start_video_sync(
    spark: SparkSession,
    records: DataFrame,
    changelog_path: str,
    feed_path: str,
    quarantine_path: str,
    checkpoint: str,
    clock,
    available_now: bool = True,
    processing_time: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the sync stream over streaming video ``records``.

    Options as for :func:`tidetable.streaming.ingest_stream.start_watch_ingest`.
    Applying a change twice is harmless here (the latest position wins), so
    ``deduplicate=False`` only costs repeated quarantine rows for copies.
    """

    taken = TakenOffsets(spark, f"{checkpoint}/taken_offsets") if deduplicate else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = taken.fresh(batch, batch_id) if taken else batch
        sync_batch(
            batch.sparkSession, batch, batch_id, changelog_path, feed_path, quarantine_path, clock, stream_id(spark, checkpoint)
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
