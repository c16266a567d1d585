"""Playbacks: what viewers did after each start of a video."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.operators.ordered import as_of
from tidetable.plans.history_jobs import COMPLETION_TYPES, START_TYPES
from tidetable.runtime import apply_job_settings
from tidetable.sources import tables as src

VIEWING = ["user_id", "session_id", "video_id"]


def playbacks(history: DataFrame) -> DataFrame:
    """One row for each start: it holds all events of the same viewer,
    session and video up to the next later start.

    Starts at the same instant are one. Events before the first start belong
    to no playback; nor do those without an event time."""
    rows = history.where("event_ts is not null").select(*VIEWING, "event_type", "event_ts", "bytes_read")
    starts = rows.where(F.col("event_type").isin(*START_TYPES)).select(*VIEWING, F.col("event_ts").alias("started_at")).distinct()
    found = as_of(rows, starts, VIEWING, "event_ts", "started_at", "_start").where("_start is not null")
    return found.groupBy(*VIEWING, F.col("_start.started_at").alias("started_at")).agg(
        F.max("event_ts").alias("last_event_ts"), F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("bytes_read"), F.lit(0)).alias("bytes"),
        F.max(F.coalesce(F.col("event_type").isin(*COMPLETION_TYPES), F.lit(False))).alias("completed"),
    )


def video_playbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playbacks in the watch history, with their length and completion."""
    apply_job_settings(spark)
    return playbacks(src.watch_history(spark, tables_dir))
