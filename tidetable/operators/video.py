"""Routing of video change records and the documents they produce.

Checks run in order and the first failure skips the record:

1. ``malformed``     body is not a UTF-8 JSON object
2. ``bad_payload``   ``payload`` is present but not an object
3. ``missing_key``   ``payload.id`` is absent or falsy
4. ``unknown_type``  ``type`` is not exactly one of the six change types
5. ``bad_type``      the id is neither a string nor an integer, or (for an
                     upsert) a document field has a JSON type it cannot hold

Created and updated records are upserts that replace the whole document;
deleted records remove it. Video records need no envelope version.
Change order is arrival order on the broker: (timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetable.functions import jsonvals as J
from tidetable.schemas import DOCUMENT_COLUMNS

VIDEO_REASONS = ["malformed", "bad_payload", "missing_key", "unknown_type", "bad_type"]
# Change types, matched exactly (case and spelling).
UPSERT_TYPES = ["video.created", "VIDEO_CREATED", "video.updated", "VIDEO_UPDATED"]
DELETE_TYPES = ["video.deleted", "VIDEO_DELETED"]
TEXT_FIELDS = ["title", "description", "upload_status", "created_at", "updated_at"]
# Text fields that default to '' when absent; the timestamps stay NULL.
DEFAULT_EMPTY = ["title", "description", "upload_status"]
INTEGER_FIELDS = ["duration_seconds", "size_bytes"]
_PAYLOAD = ["id", *TEXT_FIELDS, *INTEGER_FIELDS]
ORDER_COLUMNS = ["timestamp", "partition", "offset"]


def _clock_col(clock) -> Column:
    return clock if isinstance(clock, Column) else F.lit(clock).cast("timestamp")


def classify_video(records: DataFrame, clock) -> DataFrame:
    """Add ``action`` (upsert, delete, skip), ``reason``, ``video_id`` and the
    document fields to topic records. All input columns are kept.

    Document fields are filled for upserts only; ``indexed_at`` is ``clock``.
    """
    steps, final = _classification(clock)
    staged = records
    for cols in steps:
        staged = staged.select("*", *cols)
    return staged.select(*[F.col(n) for n in records.columns], *final)


# Built column expressions per (Spark context, clock), reused by every
# micro-batch of a stream.
_BUILT: dict = {}


def _classification(clock) -> tuple[list[list[Column]], list[Column]]:
    from pyspark import SparkContext

    now = _clock_col(clock)
    key = (SparkContext._active_spark_context.applicationId, str(now))
    if key not in _BUILT:
        if len(_BUILT) > 16:
            _BUILT.clear()
        _BUILT[key] = _build_classification(now)
    return _BUILT[key]


def _build_classification(now: Column) -> tuple[list[list[Column]], list[Column]]:
    c = F.col
    steps: list[list[Column]] = [
        [J.parse_body(c("value")).alias("_json")],
        [J.fields(J.whole_object(c("_json"), c("value")), ["type", "payload"]).alias("_env")],
        [
            J.json_type(c("_env.payload")).alias("_payload_t"),
            J.fields(c("_env.payload"), _PAYLOAD).alias("_p"),
            F.when(
                J.scalar_type(c("_env.type")) == "STRING",
                F.try_variant_get(c("_env.type"), "$", "string"),
            ).alias("_type"),
        ],
        [
            F.when(J.is_wide_integer(c("_p.id")), F.lit("integer")).otherwise(J.json_type(c("_p.id"))).alias("_id_t"),
            *[J.scalar_type(c(f"_p.{f}")).alias(f"_{f}_t") for f in TEXT_FIELDS + INTEGER_FIELDS],
        ],
    ]
    steps.append([J.is_truthy(c("_p.id"), c("_id_t")).alias("_has_id")])
    is_upsert = F.coalesce(c("_type").isin(*UPSERT_TYPES), F.lit(False))
    is_delete = F.coalesce(c("_type").isin(*DELETE_TYPES), F.lit(False))
    doc_types_ok = F.lit(True)
    for f in TEXT_FIELDS:
        doc_types_ok = doc_types_ok & J.allows(c(f"_{f}_t"), "string")
    for f in INTEGER_FIELDS:
        doc_types_ok = doc_types_ok & J.allows(c(f"_{f}_t"), "integer")
    reason = (
        F.when(c("_env").isNull(), F.lit("malformed"))
        .when(~c("_payload_t").isin("absent", "object"), F.lit("bad_payload"))
        .when(~c("_has_id"), F.lit("missing_key"))
        .when(~(is_upsert | is_delete), F.lit("unknown_type"))
        .when(~c("_id_t").isin("string", "integer"), F.lit("bad_type"))
        .when(is_upsert & ~doc_types_ok, F.lit("bad_type"))
    )
    steps.append([reason.alias("reason")])
    steps.append(
        [
            F.when(c("reason").isNotNull(), F.lit("skip"))
            .when(is_upsert, F.lit("upsert"))
            .otherwise(F.lit("delete"))
            .alias("action")
        ]
    )
    upsert = c("action") == "upsert"

    def text(f: str) -> Column:
        val = F.try_variant_get(c(f"_p.{f}"), "$", "string")
        if f in DEFAULT_EMPTY:
            val = F.when(c(f"_{f}_t").isNull(), F.lit("")).otherwise(val)
        return F.when(upsert, val).alias(f)

    def integer(f: str) -> Column:
        return F.when(upsert, F.try_variant_get(c(f"_p.{f}"), "$", "bigint")).alias(f)

    video_id = F.when(c("_env").isNotNull() & c("_has_id"), J.as_text(c("_p.id"), c("_id_t")))
    final = [
        video_id.alias("video_id"),
        c("action"),
        c("reason"),
        text("title"),
        text("description"),
        integer("duration_seconds"),
        integer("size_bytes"),
        text("upload_status"),
        text("created_at"),
        text("updated_at"),
        F.when(upsert, now).alias("indexed_at"),
    ]
    return steps, final


def position(prefix: str = "") -> Column:
    """Broker position of a change as one orderable struct."""
    return F.struct(*[F.col(f"{prefix}{n}").alias(n) for n in ORDER_COLUMNS])


def last_change_per_video(changes: DataFrame) -> DataFrame:
    """The latest change per ``video_id`` in broker order.

    A ``max_by`` aggregate rather than a ranking window: it combines
    map-side, so a video with millions of changes (one hot key) ships one
    partial result per task instead of all its rows to one task.
    """
    packed = F.struct(*[F.col(n) for n in ["action", *DOCUMENT_COLUMNS[1:]]])
    pos = position()
    return (
        changes.groupBy("video_id")
        .agg(F.max_by(packed, pos).alias("_last"), F.max(pos).alias("_pos"))
        .select(
            "video_id",
            *[F.col(f"_pos.{n}").alias(n) for n in ORDER_COLUMNS],
            "_last.*",
        )
    )


def documents_of(changes: DataFrame) -> DataFrame:
    """Documents of upsert changes, in document column order."""
    return changes.where(F.col("action") == "upsert").select(*DOCUMENT_COLUMNS)


def apply_changes(documents: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply one net change per video to a document table.

    A video with a change takes the change's document, or disappears when
    the change is a delete (a delete of an unknown id changes nothing);
    untouched documents stay as they are. One outer join reads each side
    once.
    """
    before = documents.select("video_id", F.struct(*DOCUMENT_COLUMNS[1:]).alias("_before"))
    after = net_changes.select("video_id", "action", F.struct(*DOCUMENT_COLUMNS[1:]).alias("_after"))
    joined = before.join(after, "video_id", "full_outer").where("action is null or action <> 'delete'")
    document = F.when(F.col("action").isNull(), F.col("_before")).otherwise(F.col("_after"))
    return joined.select("video_id", document.alias("_document")).select("video_id", "_document.*")
