"""Video change-log jobs: route records, fold them into current documents,
and report on the changes.

The change log is reduced to one net change per video with a ``max_by``
aggregate (combined map-side, so a video with millions of changes costs one
partial row per task), and only then joined to the documents.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.functions.fence import fence
from tidetable.operators.ordered import previous_value
from tidetable.operators.video import (
    ORDER_COLUMNS,
    VIDEO_REASONS,
    apply_changes,
    classify_video,
    documents_of,
    last_change_per_video,
)
from tidetable.runtime import apply_job_settings, processing_clock, run_folder
from tidetable.schemas import DOCUMENT_COLUMNS, VIDEO_DOCUMENT
from tidetable.sinks.feed import index_feed, write_feed, read_feed
from tidetable.sinks.tables import append_rejects, read_rejects
from tidetable.sources import tables as src
from tidetable.sources.topics import by_record

# Outcome codes of a routed record: the two actions, then the skip reasons.
_OUTCOMES = ["upsert", "delete", *VIDEO_REASONS]
_DOC_FIELDS = DOCUMENT_COLUMNS[1:]
INDEX_NAME = "videos"


def routed_records(records: DataFrame, clock) -> DataFrame:
    """Distinct (partition, offset) video records with ``video_id``,
    ``action``, ``reason``, the document fields (upserts only), the broker
    ``timestamp`` and, for skipped records only, the body.

    As with watch records, copies are removed by grouping on the record
    columns while the outcome comes out of the aggregate as an integer: a
    hash aggregate, and later filters on the action cannot be pushed into
    the scan to repeat the decode. The fence on the code stops filters on
    the grouping keys (such as the NULL checks a join infers) just above
    the decode.
    """
    classified = classify_video(by_record(records), clock)
    outcome = F.when(F.col("action") == "skip", F.col("reason")).otherwise(F.col("action"))
    code = F.array_position(F.array(*[F.lit(o) for o in _OUTCOMES]), outcome)
    slim = classified.select(
        "partition",
        "offset",
        "timestamp",
        "video_id",
        *_DOC_FIELDS,
        F.when(F.col("action") == "skip", F.col("value")).alias("value"),
        fence(code).alias("_code"),
    )
    keys = [c for c in slim.columns if c != "_code"]
    deduped = slim.groupBy(*keys).agg(F.max("_code").alias("_code"))
    name = F.element_at(F.array(*[F.lit(o) for o in _OUTCOMES]), F.col("_code").cast("int"))
    action = F.when(F.col("_code") <= 2, name).otherwise(F.lit("skip"))
    reason = F.when(F.col("_code") > 2, name)
    return deduped.select(
        "partition", "offset", "timestamp", "video_id",
        action.alias("action"), reason.alias("reason"), *_DOC_FIELDS, "value",
    )


def _routed(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    apply_job_settings(spark)
    return routed_records(src.video_messages(spark, tables_dir), processing_clock(spark, clock))


def accepted_changes(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("action") != "skip").select(
        *ORDER_COLUMNS, "action", *DOCUMENT_COLUMNS
    )


def video_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action (upsert, delete or skip), reason and target id of every
    distinct video record."""
    return _routed(spark, tables_dir).select("partition", "offset", "video_id", "action", "reason")


def video_document_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document each accepted create or update record would write."""
    return (
        _routed(spark, tables_dir)
        .where(F.col("action") == "upsert")
        .select("partition", "offset", *DOCUMENT_COLUMNS)
    )


def video_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of skipped video records per reason."""
    return (
        _routed(spark, tables_dir)
        .where(F.col("action") == "skip")
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def video_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped video records with reason and body, written to a quarantine
    table and read back."""
    path = f"{run_folder(spark, 'video-quarantine')}/video_quarantine"
    skipped = _routed(spark, tables_dir).where(F.col("action") == "skip")
    append_rejects(skipped.select("partition", "offset", "reason", "value"), path)
    return read_rejects(spark, path)


def video_changelog_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents after folding the whole change log into an empty index."""
    net = last_change_per_video(accepted_changes(_routed(spark, tables_dir)))
    return documents_of(net)


def synced_documents(documents: DataFrame, routed: DataFrame) -> DataFrame:
    """Current documents after applying the accepted changes of ``routed``."""
    return apply_changes(documents, last_change_per_video(accepted_changes(routed)))


def video_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change log to the indexed documents: quarantine skipped
    records, write the new document state and the index action feed, and
    return the state read back."""
    apply_job_settings(spark)
    root = run_folder(spark, "video-sync")
    documents = src.video_documents(spark, tables_dir)
    # Three writes read the routed records and the net changes: keep both
    # so each record is decoded, and each video reduced, once.
    routed = _routed(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    net = last_change_per_video(accepted_changes(routed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_rejects(
            routed.where(F.col("action") == "skip").select("partition", "offset", "reason", "value"),
            f"{root}/video_quarantine",
        )
        apply_changes(documents, net).write.option("compression", "zstd").parquet(
            f"{root}/documents"
        )
        write_feed(index_feed(net, INDEX_NAME), f"{root}/feed")
    finally:
        net.unpersist()
        routed.unpersist()
    return spark.read.schema(VIDEO_DOCUMENT).parquet(f"{root}/documents")


def video_upsert_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed documents after applying only the create and update changes."""
    upserts = accepted_changes(_routed(spark, tables_dir)).where(F.col("action") == "upsert")
    return apply_changes(src.video_documents(spark, tables_dir), last_change_per_video(upserts))


def video_delete_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed documents after applying only the delete changes."""
    deleted = (
        _routed(spark, tables_dir).where(F.col("action") == "delete").select("video_id").distinct()
    )
    return src.video_documents(spark, tables_dir).join(deleted, "video_id", "left_anti")


def video_index_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk action feed, one net index or delete action per changed video,
    written as JSON lines and read back."""
    net = last_change_per_video(accepted_changes(_routed(spark, tables_dir)))
    path = f"{run_folder(spark, 'video-feed')}/feed"
    write_feed(index_feed(net, INDEX_NAME), path)
    return read_feed(spark, path)


def video_state_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos inserted, updated or deleted by applying the change log."""
    net = last_change_per_video(accepted_changes(_routed(spark, tables_dir)))
    before = src.video_documents(spark, tables_dir).select("video_id", F.lit(True).alias("_before"))
    joined = net.select("video_id", "action").join(before, "video_id", "left")
    change = (
        F.when((F.col("action") == "upsert") & F.col("_before"), F.lit("updated"))
        .when(F.col("action") == "upsert", F.lit("inserted"))
        .when(F.col("_before"), F.lit("deleted"))
    )
    return joined.select("video_id", change.alias("change")).where(F.col("change").isNotNull())


def video_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: accepted upserts and deletes, first and last broker time,
    and whether its last change leaves it live."""
    changes = accepted_changes(_routed(spark, tables_dir))
    pos = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    return changes.groupBy("video_id").agg(
        F.sum((F.col("action") == "upsert").cast("long")).alias("upserts"),
        F.sum((F.col("action") == "delete").cast("long")).alias("deletes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.when(F.max_by(F.col("action"), pos) == "upsert", F.lit("live"))
        .otherwise(F.lit("deleted"))
        .alias("final"),
    )


def video_resurrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos brought back by an upsert right after a delete."""
    changes = accepted_changes(_routed(spark, tables_dir)).select(*ORDER_COLUMNS, "video_id", "action")
    with_prev = previous_value(
        changes, "video_id", "timestamp", ORDER_COLUMNS, "action", "_prev_action",
        bucket_seconds=86400,
    )
    returns = with_prev.where((F.col("action") == "upsert") & (F.col("_prev_action") == "delete"))
    return returns.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("returns"), F.min("timestamp").alias("first_return")
    )


def video_library_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live library size per upload status after the change log is applied."""
    docs = synced_documents(src.video_documents(spark, tables_dir), _routed(spark, tables_dir))
    return docs.groupBy("upload_status").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum((F.col("description") == "").cast("long")).alias("empty_description"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("duration_seconds"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("size_bytes"),
    )


def video_duration_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live library size per ten minutes of duration after the change log is
    applied, to size storage tiers."""
    docs = synced_documents(src.video_documents(spark, tables_dir), _routed(spark, tables_dir))
    start = F.col("duration_seconds") - F.pmod("duration_seconds", F.lit(600))
    return docs.groupBy(start.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("videos"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size_bytes"),
        F.count_if(F.col("size_bytes").isNull()).alias("unsized"),
    )
