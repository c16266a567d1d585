"""The video library through time: versions of each document with their
periods of validity, what events looked like when they happened, and how
long uploads stay in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidetable.operators.ordered import as_of, time_bucket
from tidetable.operators.watch import ACCEPTED
from tidetable.plans.ingest import validated_records
from tidetable.plans.video_jobs import accepted_changes, routed_records
from tidetable.runtime import apply_job_settings, processing_clock
from tidetable.schemas import DOCUMENT_COLUMNS
from tidetable.sources import tables as src

CONTENT = [c for c in DOCUMENT_COLUMNS if c not in ("video_id", "indexed_at")]
DAY_SECONDS = 86_400


def document_versions(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every video: ``version`` (1, 2, 3, ...), the document
    and its period, from ``valid_from`` up to but not including ``valid_to``.

    ``documents`` were indexed before all ``changes``, which apply in broker
    order. A delete ends a version and begins none; ``ended_by`` tells which
    action ended it. ``valid_to`` and ``ended_by`` are NULL while it lasts.

    Changes are ordered within a day of a video. The count of earlier
    versions, and the change that follows the last one of a day, come from a
    summary with one row per video and day.
    """
    first = documents.select("video_id", *CONTENT, F.lit("upsert").alias("action"), F.col("indexed_at").alias("valid_from"))
    later = changes.select("video_id", *CONTENT, "action", F.col("timestamp").alias("valid_from"), "timestamp", "partition", "offset")
    # Without a broker time, the indexed documents come before all changes.
    rows = first.unionByName(later, allowMissingColumns=True).withColumn("day", time_bucket(F.col("timestamp"), DAY_SECONDS))
    begins = (F.col("action") == "upsert").cast("long")
    order = ["timestamp", "partition", "offset"]
    change = F.struct(*order, "action")
    within = Window.partitionBy("video_id", "day").orderBy(*order)
    rows = rows.withColumn("_next", F.lead(change).over(within)).withColumn("_number", F.sum(begins).over(within))
    days = rows.groupBy("video_id", "day").agg(F.min(change).alias("_first"), F.sum(begins).alias("_versions"))
    by_day = Window.partitionBy("video_id").orderBy("day")
    days = days.select(
        F.col("video_id").alias("_video"), F.col("day").alias("_day"), F.lead("_first").over(by_day).alias("_after"),
        F.sum("_versions").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
    )
    rows = rows.join(days, (F.col("video_id") == F.col("_video")) & F.col("day").eqNullSafe(F.col("_day")))
    end = F.coalesce("_next", "_after")
    return rows.where("action = 'upsert'").select(
        "video_id", (F.col("_number") + F.coalesce("_earlier", F.lit(0))).alias("version"), *CONTENT,
        "valid_from", end["timestamp"].alias("valid_to"), end["action"].alias("ended_by"),
    )


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    routed = routed_records(src.video_messages(spark, tables_dir), processing_clock(spark))
    return document_versions(src.video_documents(spark, tables_dir), accepted_changes(routed))


def video_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every video document with its period of validity."""
    return _versions(spark, tables_dir).drop("ended_by")


def enrich_events(events: DataFrame, versions: DataFrame, columns: list[str]) -> DataFrame:
    """``events`` (with video_id and event_ts) with ``known`` and the
    ``columns`` of the video's version that was valid at the event's time."""
    # A document indexed after the first change to its video was never valid.
    periods = versions.where("valid_to is null or valid_to > valid_from").select("video_id", "valid_from", "valid_to", *columns)
    found = as_of(events, periods, ["video_id"], "event_ts", "valid_from", "_version")
    valid = F.coalesce(F.col("_version").isNotNull() & (F.col("_version.valid_to").isNull() | (F.col("_version.valid_to") > F.col("event_ts"))), F.lit(False))
    found = found.withColumn("known", valid)
    return found.select(*events.columns, "known", *[F.when(F.col("known"), F.col(f"_version.{c}")).alias(c) for c in columns])


def watch_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted watch events with the title, length and upload status that
    their video had at that moment."""
    versions = _versions(spark, tables_dir)
    events = validated_records(src.watch_messages(spark, tables_dir), processing_clock(spark)).where(F.col("outcome") == ACCEPTED)
    events = events.select("partition", "offset", "event_type", "video_id", "user_id", "event_ts")
    return enrich_events(events, versions, ["title", "duration_seconds", "upload_status"])


def video_upload_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long videos stay in each upload status, and what follows.

    A stay runs over consecutive versions with the same status. Stays that
    are still open last until the processing clock."""
    versions = _versions(spark, tables_dir)
    order = Window.partitionBy("video_id").orderBy("version")
    status = F.col("upload_status")
    # Null, the empty text and no version at all are three different things.
    before = F.lag(F.struct("upload_status", "ended_by")).over(order)
    goes_on = before.isNotNull() & (before["ended_by"] == "upsert") & before["upload_status"].eqNullSafe(status)
    stays = versions.withColumn("_begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    stays = stays.withColumn("_stay", F.sum("_begins").over(order)).groupBy("video_id", "_stay", "upload_status").agg(
        F.min_by("valid_from", "version").alias("since"), F.max_by(F.struct("valid_to", "ended_by"), "version").alias("end")
    )
    following = F.lead("upload_status").over(Window.partitionBy("video_id").orderBy("_stay"))
    outcome = F.when(F.col("end.ended_by") == "delete", "deleted").when(F.col("end.ended_by") == "upsert", "changed").otherwise("open")
    until = F.coalesce("end.valid_to", processing_clock(spark))
    stays = stays.select(
        "upload_status", outcome.alias("outcome"), F.when(F.col("end.ended_by") == "upsert", following).alias("next_status"),
        ((F.unix_micros(until) - F.unix_micros("since")) / 1_000_000).alias("seconds"),
    )
    return stays.groupBy("upload_status", "outcome", "next_status").agg(
        F.count(F.lit(1)).alias("stays"), F.median("seconds").alias("median_seconds"), F.max("seconds").alias("longest_seconds")
    )
