"""Watch ingestion jobs and their operational reports.

Each job takes the folder holding the input tables and returns a
DataFrame. Jobs that write (ingestion, quarantine) put their tables in a new
run folder under the cluster's shared folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.functions import jsonvals as J
from tidetable.operators.watch import ACCEPTED
from tidetable.plans.ingest import ingest_watch, validated_records
from tidetable.runtime import apply_job_settings, processing_clock, run_folder
from tidetable.sinks.tables import create_history_table, read_history, read_rejects
from tidetable.sources import tables as src
from tidetable.sources.topics import by_record

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _validated(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    apply_job_settings(spark)
    return validated_records(src.watch_messages(spark, tables_dir), processing_clock(spark, clock))


def run_ingest(spark: SparkSession, records: DataFrame, clock=None) -> tuple[str, str]:
    """Ingest ``records`` into a new history table and quarantine; returns
    their paths."""
    root = run_folder(spark, "watch-ingest")
    history, quarantine = f"{root}/watch_history", f"{root}/watch_quarantine"
    create_history_table(spark, history)
    ingest_watch(spark, records, history, quarantine, processing_clock(spark, clock))
    return history, quarantine


def watch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the landed watch records, append the accepted ones to a new
    day-partitioned history table (rejects to its quarantine) and return the
    table's rows."""
    apply_job_settings(spark)
    history, _ = run_ingest(spark, src.watch_messages(spark, tables_dir))
    return read_history(spark, history)


def watch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected watch record with its reason and body, read back from
    the quarantine table the ingestion job writes."""
    apply_job_settings(spark)
    _, quarantine = run_ingest(spark, src.watch_messages(spark, tables_dir))
    return read_rejects(spark, quarantine)


def daily_watch_totals_of(history: DataFrame) -> DataFrame:
    """Events and bytes per UTC day and event type (as stored)."""
    return history.groupBy("event_day", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("long").alias("bytes"),
    )


def daily_watch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed watch records, read the table back and total events
    and bytes per day and event type."""
    apply_job_settings(spark)
    history, _ = run_ingest(spark, src.watch_messages(spark, tables_dir))
    return daily_watch_totals_of(read_history(spark, history))


def watch_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation outcome of every distinct watch record."""
    return _validated(spark, tables_dir).select("partition", "offset", "outcome")


def watch_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time and UTC day of each accepted record, and whether the time
    came from the clock because the record had none."""
    return (
        _validated(spark, tables_dir)
        .where(F.col("outcome") == ACCEPTED)
        .select("partition", "offset", "event_ts", "event_day", "from_clock")
    )


def watch_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rejected records per reason."""
    return (
        _validated(spark, tables_dir)
        .where(F.col("outcome") != ACCEPTED)
        .groupBy(F.col("outcome").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def watch_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: distinct records, accepted, rejected and the
    offset range."""
    ok = (F.col("outcome") == ACCEPTED).cast("long")
    return (
        _validated(spark, tables_dir)
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(ok).alias("accepted"),
            F.sum(1 - ok).alias("rejected"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
    )


def watch_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late accepted events reached the broker, per event day.

    Lag is broker time minus event time, over records that carried their
    own timestamp.
    """
    lag = F.unix_micros("timestamp") - F.unix_micros("event_ts")
    return (
        _validated(spark, tables_dir)
        .where((F.col("outcome") == ACCEPTED) & ~F.col("from_clock"))
        .select("event_day", lag.alias("lag"))
        .groupBy("event_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("lag") > _HOUR_MICROS).cast("long")).alias("late_rows"),
            F.sum((F.col("lag") > _DAY_MICROS).cast("long")).alias("very_late_rows"),
            F.floor(F.max("lag") / 1_000_000).cast("long").alias("max_lag_seconds"),
        )
    )


def watch_resent_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies stored byte-identical at two or more distinct records.

    Copies of a record are removed first, by record key. Bodies are then
    counted by a 96-bit hash, which combines before the shuffle, and only the
    bodies whose hash repeats are grouped by their exact bytes, so a hash
    collision cannot merge different bodies and a body sent very often
    burdens no single task.
    """
    apply_job_settings(spark)
    records = (
        src.watch_messages(spark, tables_dir)
        .where(F.col("value").isNotNull())
        .select("value", "partition", "offset", "timestamp", F.xxhash64("value").alias("_h1"), F.hash("value").alias("_h2"))
    )
    once = records.groupBy("partition", "offset", "_h1", "_h2").agg(F.min("timestamp").alias("ts"))
    repeated = once.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_h1", "_h2")
    resent = records.join(repeated, ["_h1", "_h2"], "left_semi")
    per_record = resent.groupBy("partition", "offset", "value").agg(F.min("timestamp").alias("ts"))
    per_body = per_record.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    return per_body.where("copies >= 2")


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets present, missing and landed twice per topic partition of both
    topics."""
    apply_job_settings(spark)
    both = src.watch_messages(spark, tables_dir).select("topic", "partition", "offset").unionByName(
        src.video_messages(spark, tables_dir).select("topic", "partition", "offset")
    )
    per_offset = both.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum((F.col("n") > 1).cast("long")).alias("landed_twice"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            "landed_twice",
        )
    )


def watch_client_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted watch events, bytes and distinct viewers per client platform
    and app version, from the optional ``payload.client`` object that the
    history table does not keep (NULL platform and app: no client sent).

    A group spans the whole topic, so its bytes can exceed 64 bits; they are
    totalled as decimals."""
    apply_job_settings(spark)
    validated = validated_records(
        src.watch_messages(spark, tables_dir),
        processing_clock(spark),
        extra=("client_platform", "client_app"),
    )
    return (
        validated.where(F.col("outcome") == ACCEPTED)
        .groupBy("client_platform", "client_app")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum(F.col("bytes_read").cast("decimal(19,0)")), F.lit(0)).cast("decimal(38,0)").alias("bytes"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def envelope_of(records: DataFrame) -> DataFrame:
    """Envelope facts of topic records: decoded, version, event_type and the
    JSON kind of the payload ('object', 'null', 'absent' or 'other')."""
    env = J.fields(J.whole_object(F.col("_json"), F.col("value")), ["version", "type", "payload"])
    parsed = records.select("*", J.parse_body(F.col("value")).alias("_json"))
    staged = parsed.select("topic", "partition", "offset", env.alias("e"))
    decoded = F.col("e").isNotNull()

    def text(key: str):
        v = F.col(f"e.{key}")
        return F.when(
            decoded,
            F.when(J.json_type(v) == "absent", F.lit("")).otherwise(J.as_string(v)),
        )

    kind = J.json_type(F.col("e.payload"))
    return staged.select(
        "topic",
        "partition",
        "offset",
        decoded.alias("decoded"),
        text("version").alias("version"),
        text("type").alias("event_type"),
        F.when(decoded, F.when(kind.isin("object", "null", "absent"), kind).otherwise("other")).alias(
            "payload_kind"
        ),
    )


def envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope facts of every distinct record of both topics.

    Copies of a record decode to identical rows, so a hash ``distinct`` over
    the decoded columns removes them (``dropDuplicates`` on the key would
    keep text columns in ``first()`` buffers and sort instead).
    """
    apply_job_settings(spark)
    both = src.watch_messages(spark, tables_dir).unionByName(src.video_messages(spark, tables_dir))
    return envelope_of(by_record(both, "topic")).distinct()
