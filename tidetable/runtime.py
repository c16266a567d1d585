"""Session settings, the shared work folder and the processing clock.

Jobs that write (tables, quarantines, stream checkpoints) put their output
under the shared folder the cluster names in ``spark.checkpoint.dir``, one
new sub-folder per run, so executors on any host see the same files and a
rerun never collides with an earlier one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CLOCK_CONF = "spark.tidetable.clock"
# Processing time used by the report jobs when neither the caller nor the
# session names one: the close of the November 2026 broker window they
# report on. Pinning it keeps reruns identical.
REPORT_CLOCK = "2026-12-01T00:00:00Z"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidetable", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, zstd, ...)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Session settings the transforms depend on for their meaning."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh private folder (and the setting with it); a
    cluster session without it is refused, since a host-local folder is
    invisible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidetable-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def processing_clock(spark: SparkSession, clock=None) -> Column:
    """The processing time stamped on rows, as a timestamp literal.

    Order of precedence: the ``clock`` argument, the session setting
    ``spark.tidetable.clock``, then :data:`REPORT_CLOCK`. Streams that want
    wall-clock time pass ``F.current_timestamp()``.
    """
    if isinstance(clock, Column):
        return clock
    value = clock or spark.conf.get(CLOCK_CONF, None) or REPORT_CLOCK
    return F.lit(value).cast("timestamp")


def freeze_clock(spark: SparkSession, clock) -> Column:
    """``clock`` as a timestamp literal, evaluated once.

    A job that reads its input more than once, or recomputes blocks lost
    with an executor, must stamp every row with the same instant; an
    expression such as ``current_timestamp()`` is evaluated once here, so a
    stream gets one clock per micro-batch.
    """
    if isinstance(clock, Column):
        return F.lit(spark.range(1).select(clock.cast("timestamp")).first()[0]).cast("timestamp")
    return F.lit(clock).cast("timestamp")
