"""Reports over the watch history table.

Every report reads the table as it stands (repeated rows count), or only
the event days of its optional ``days`` range (a partition filter), and is a
grouped aggregate, so Spark combines rows map-side before each shuffle and
the hot video (a tenth of all rows) costs one partial row per task. Per-key
orderings (sessions) go through the bucketed helpers of
:mod:`tidetable.operators.ordered` for the same reason. Reports that also
need the video documents aggregate the history first and join the per-video
result, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidetable.functions.isotime import utc_day
from tidetable.operators.ordered import gap_sessions, previous_value
from tidetable.runtime import apply_job_settings
from tidetable.sources import tables as src

# Event types that count as a start or a completion, matched exactly.
START_TYPES = ["watch.started", "WATCH_STARTED"]
COMPLETION_TYPES = ["watch.completed", "WATCH_COMPLETED"]
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
_HOUR_MICROS = 3_600_000_000


def _history(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """The history table, or only the event days in ``days`` (first, last),
    a filter on the partition column that prunes whole day folders."""
    apply_job_settings(spark)
    history = src.watch_history(spark, tables_dir)
    if days:
        first, last = days
        history = history.where(F.col("event_day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return history


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _bytes() -> Column:
    return F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("long")


def _is_start() -> Column:
    return F.col("event_type").isin(*START_TYPES)


def _is_completion() -> Column:
    return F.col("event_type").isin(*COMPLETION_TYPES)


def watch_daily_summary(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Events, bytes, distinct viewers and distinct videos per day and type."""
    return (
        _history(spark, tables_dir, days)
        .groupBy("event_day", "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _bytes().alias("bytes"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("video_id").alias("videos"),
        )
    )


def per_video_activity(history: DataFrame) -> DataFrame:
    """Starts, completions, events and bytes per video."""
    return history.groupBy("video_id").agg(
        _count_if(_is_start()).alias("starts"),
        _count_if(_is_completion()).alias("completions"),
        F.count(F.lit(1)).alias("events"),
        _bytes().alias("bytes"),
    )


def video_watch_stats(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Starts, completions, events, bytes and distinct viewers per video."""
    return (
        _history(spark, tables_dir, days)
        .groupBy("video_id")
        .agg(
            _count_if(_is_start()).alias("starts"),
            _count_if(_is_completion()).alias("completions"),
            F.count(F.lit(1)).alias("events"),
            _bytes().alias("bytes"),
            F.count_distinct("user_id").alias("viewers"),
        )
    )


def top_videos_daily(spark: SparkSession, tables_dir: str, top: int = 10, days: tuple | None = None) -> DataFrame:
    """The ``top`` most started videos of each day (ties: smaller id first).

    Counts per (day, video) first; the rank filter becomes a per-partition
    group limit before the shuffle on the day.
    """
    starts = (
        _history(spark, tables_dir, days)
        .where(_is_start())
        .groupBy("event_day", "video_id")
        .agg(F.count(F.lit(1)).alias("starts"))
    )
    w = Window.partitionBy("event_day").orderBy(F.desc("starts"), F.asc("video_id"))
    return (
        starts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("event_day", "rank", "video_id", "starts")
    )


def video_completion_rate(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Completions per start, per video with at least one start."""
    per_video = per_video_activity(_history(spark, tables_dir, days)).where(F.col("starts") > 0)
    return per_video.select(
        "video_id",
        "starts",
        "completions",
        (F.col("completions") / F.col("starts")).cast("double").alias("completion_rate"),
    )


def user_watch_profile(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Per viewer: events, client sessions, distinct videos, bytes and the
    first and last event time."""
    session = F.when(F.col("session_id") != "", F.col("session_id"))
    return (
        _history(spark, tables_dir, days)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(session).alias("sessions"),
            F.count_distinct("video_id").alias("videos"),
            _bytes().alias("bytes"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def session_summary(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Per client session id: time span, events, distinct videos and bytes."""
    return (
        _history(spark, tables_dir, days)
        .where(F.col("session_id").isNotNull() & (F.col("session_id") != ""))
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_ts").alias("started"),
            F.max("event_ts").alias("ended"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("video_id").alias("videos"),
            _bytes().alias("bytes"),
        )
    )


def session_fragments(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Runs of a viewer's events within one hour that no gap interrupts:
    user_id, _start, _end, events and bytes. Each (viewer, hour) is ordered
    on its own, so a viewer with very many events burdens no single task."""
    hour = Window.partitionBy("user_id", hour_of(F.col("event_ts"))).orderBy("event_ts")
    since = F.unix_micros("event_ts") - F.unix_micros(F.lag("event_ts").over(hour))
    runs = events.select("user_id", "event_ts", "bytes_read", F.coalesce(since > gap_micros, F.lit(True)).cast("int").alias("_opens"))
    runs = runs.withColumn("_run", F.sum("_opens").over(hour))
    return runs.groupBy("user_id", hour_of(F.col("event_ts")), "_run").agg(
        F.min("event_ts").alias("_start"), F.max("event_ts").alias("_end"), F.count(F.lit(1)).alias("events"), _bytes().alias("bytes")
    ).select("user_id", "_start", "_end", "events", "bytes")


def merge_fragments(fragments: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Join fragments (user_id, _start, _end, events, bytes) that lie within
    the gap of each other into whole sessions."""
    labelled = gap_sessions(fragments, "user_id", "_start", "_end", gap_micros, bucket_seconds=86_400)
    return labelled.groupBy("user_id", "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum("events").cast("long").alias("events"),
        F.sum("bytes").cast("long").alias("bytes"),
    )


def sessionize(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Inactivity sessions per viewer: a new session starts where the gap to
    the viewer's previous event exceeds ``gap_micros`` (an equal gap
    continues it). ``events`` needs ``user_id``, ``event_ts`` and
    ``bytes_read``. Events are reduced to fragments first, and only those
    are joined across hours."""
    return merge_fragments(session_fragments(events, gap_micros), gap_micros)


def session_windows(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Viewer sessions split by more than 30 minutes of inactivity."""
    return sessionize(_history(spark, tables_dir, days).where(F.col("user_id").isNotNull()))


def daily_active_users(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Exact distinct viewers per UTC day."""
    return (
        _history(spark, tables_dir, days)
        .groupBy("event_day")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def hour_of(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _HOUR_MICROS) * _HOUR_MICROS)


def hourly_traffic(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Events, bytes and distinct viewers per UTC hour of event time."""
    return (
        _history(spark, tables_dir, days)
        .groupBy(hour_of(F.col("event_ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            _bytes().alias("bytes"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def watch_history_duplicates(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Rows stored more than once (all fields equal but ``ingested_at``)."""
    keys = ["event_type", "video_id", "user_id", "session_id", "bytes_read", "event_ts"]
    return (
        _history(spark, tables_dir, days)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("copies") >= 2)
    )


def hot_video_share(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Per day, the most watched video (ties: smaller id) and its share of
    the day's events."""
    per_video = (
        _history(spark, tables_dir, days)
        .groupBy("event_day", "video_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Fewest of the negative counts, then the smaller id: combines before the shuffle.
    top = F.min(F.struct((-F.col("n")).alias("n"), "video_id"))
    per_day = per_video.groupBy("event_day").agg(top.alias("top"), F.sum("n").cast("long").alias("events"))
    return per_day.select(
        "event_day",
        F.col("top.video_id").alias("top_video"),
        (-F.col("top.n")).alias("top_events"),
        "events",
        (-F.col("top.n") / F.col("events")).cast("double").alias("share"),
    )


def watch_orphan_videos(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Watch activity of videos the search index does not hold."""
    per_video = (
        _history(spark, tables_dir, days)
        .groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    indexed = src.video_documents(spark, tables_dir).select("video_id")
    return per_video.join(indexed, "video_id", "left_anti")


def video_catalog_views(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Every indexed video with its starts, completions, events and bytes
    (0 when never watched)."""
    activity = per_video_activity(_history(spark, tables_dir, days))
    docs = src.video_documents(spark, tables_dir).select("video_id", "title", "upload_status")
    joined = docs.join(activity, "video_id", "left")
    return joined.select(
        "video_id",
        "title",
        "upload_status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["starts", "completions", "events", "bytes"]],
    )


# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error is five standard deviations away. Used where groups are few (days).
SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: errors within 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Estimated distinct viewers per day, from one HyperLogLog++ sketch per
    day merged across tasks (no shuffle of user ids)."""
    return (
        _history(spark, tables_dir, days)
        .groupBy("event_day")
        .agg(F.approx_count_distinct("user_id", SKETCH_RSD).alias("users_estimate"))
    )


def approx_video_viewers(
    spark: SparkSession, tables_dir: str, rsd: float | None = None, days: tuple | None = None
) -> DataFrame:
    """Distinct viewers per video over the whole history.

    Videos are many and mostly small, and a HyperLogLog++ sketch at 1% error
    holds about 12 KB per group: a task seeing a hundred thousand videos
    would build and ship over a gigabyte of sketches. Counting distinct
    (video, viewer) pairs, deduplicated map-side and shuffled on the pair,
    moves far less and is exact, so it is the default; pass ``rsd`` to use
    sketches instead (worth it only for few, very large groups).
    """
    history = _history(spark, tables_dir, days)
    if rsd is not None:
        estimate = F.approx_count_distinct("user_id", rsd)
    else:
        estimate = F.count_distinct("user_id")
    return history.groupBy("video_id").agg(estimate.alias("viewers_estimate"))


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str, days: tuple | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes per event, per
    day, with the exact number of rows they summarise."""
    q = F.percentile_approx("bytes_read", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _history(spark, tables_dir, days)
        .where(F.col("bytes_read").isNotNull())
        .groupBy("event_day")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "event_day",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_videos(spark: SparkSession, tables_dir: str, share: float = 0.01, days: tuple | None = None) -> DataFrame:
    """Videos holding at least ``share`` of all watch events.

    Counts per video combine map-side, so the hot video costs one partial
    count per task; the total row count is a scalar subquery, computed once
    and folded into the filter.
    """
    history = _history(spark, tables_dir, days)
    total = history.select(F.count(F.lit(1))).scalar()
    counts = history.groupBy("video_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    return counts.where(F.col("events_estimate") >= F.lit(share) * total)


def viewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers of each weekly cohort (by first active week, from
    Monday) are active in later weeks."""
    week = F.trunc(utc_day(F.col("event_ts")), "week")
    viewers = _history(spark, tables_dir, None).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = viewers.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_viewers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_viewers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active_viewers", (F.col("active_viewers") / F.col("cohort_size")).alias("retention")
    )


def video_next_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What viewers start right after each video: steps and viewers for each
    pair of different videos."""
    starts = _history(spark, tables_dir, None).where(F.col("event_type").isin("watch.started", "WATCH_STARTED"))
    starts = starts.select("user_id", "video_id", "event_ts").distinct()
    steps = previous_value(starts, "user_id", "event_ts", ["event_ts", "video_id"], "video_id", "from_video_id", 86_400)
    steps = steps.where("from_video_id <> video_id").groupBy("from_video_id", F.col("video_id").alias("to_video_id"))
    return steps.agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("user_id").alias("viewers"))
