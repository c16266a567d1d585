"""Validation and flattening of watch events.

A watch record is accepted or rejected by checks applied in a fixed order;
the first failing check names the reject reason:

1. ``malformed``           body is not a UTF-8 JSON object
2. ``unsupported_version`` ``version`` is not the JSON string ``"1.0"``
3. ``bad_payload``         ``payload`` is present but not an object
4. ``missing_key``         ``video_id`` or ``user_id`` is absent or falsy
5. ``bad_timestamp``       ``timestamp`` is present but not ISO-8601 text
6. ``bad_type``            a stored field has a JSON type the table cannot
                           hold (text fields must be strings, ``bytes_read``
                           a 64-bit integer)

An accepted record becomes one history row. Defaults apply only to absent
keys: an absent ``type`` or ``session_id`` is ``''`` and an absent
``bytes_read`` is 0, while an explicit ``null`` is stored as NULL. An absent
``timestamp`` takes the processing clock. Nothing is trimmed or recased.

:func:`classify_watch` is a single narrow projection (no shuffle, no Python),
so the same code runs in batch jobs and in each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetable.functions import jsonvals as J
from tidetable.functions.isotime import iso_instant_steps, utc_day
from tidetable.schemas import WATCH_COLUMNS

WATCH_REASONS = [
    "malformed",
    "unsupported_version",
    "bad_payload",
    "missing_key",
    "bad_timestamp",
    "bad_type",
]
ACCEPTED = "accepted"
# The only envelope version watch events may carry.
WATCH_VERSION = "1.0"
_PAYLOAD = "video_id:variant,user_id:variant,session_id:variant,bytes_read:variant,client:variant"
_ENVELOPE = f"version:variant,type:variant,timestamp:variant,payload:struct<{_PAYLOAD}>"


def _clock_col(clock) -> Column:
    return clock if isinstance(clock, Column) else F.lit(clock).cast("timestamp")


def classify_watch(records: DataFrame, clock) -> DataFrame:
    """Add ``outcome`` and the flattened history columns to topic records.

    ``records`` needs ``value``; all its columns are kept. ``clock`` is the
    processing time (a timestamp literal, ISO text or a Column); it fills
    ``ingested_at`` and replaces an absent event timestamp. The history
    columns are NULL for rejected records, and ``from_clock`` tells which
    accepted rows took their event time from the clock. ``client_platform``
    and ``client_app`` carry the optional ``payload.client`` object, which
    the history table does not store.

    The work is laid out as successive projections, each computing a value
    once that later steps reference several times (the JSON type of every
    field, for instance); this keeps the generated code small enough for
    whole-stage code generation.
    """
    steps, final = _classification(clock)
    staged = records
    for cols in steps:
        staged = staged.select("*", *cols)
    return staged.select(*[F.col(n) for n in records.columns], *final)


# Built column expressions per (Spark context, clock): a micro-batch stream
# classifies every batch with the same expressions, and building them costs
# hundreds of driver-to-JVM calls.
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
        [J.whole_fields(c("_json"), c("value"), _ENVELOPE).alias("_env")],
        [
            # An absent payload and one that is no object both read as NULL.
            (c("_env.payload").isNull() & F.try_variant_get(c("_json"), "$[0].payload", "variant").isNotNull()).alias("_payload_bad"),
            J.scalar_type(c("_env.version")).alias("_version_t"),
            J.scalar_type(c("_env.timestamp")).alias("_ts_t"),
            J.scalar_type(c("_env.type")).alias("_type_t"),
            J.scalar_type(c("_env.payload.video_id")).alias("_video_id_t"),
            J.scalar_type(c("_env.payload.user_id")).alias("_user_id_t"),
            J.scalar_type(c("_env.payload.session_id")).alias("_session_id_t"),
            J.scalar_type(c("_env.payload.bytes_read")).alias("_bytes_read_t"),
            F.try_variant_get(c("_env.version"), "$", "string").alias("_version"),
            F.when(J.scalar_type(c("_env.timestamp")) == "STRING", F.try_variant_get(c("_env.timestamp"), "$", "string")).alias("_ts_text"),
            F.try_variant_get(c("_env.payload.video_id"), "$", "string").alias("_video_id"),
            F.try_variant_get(c("_env.payload.user_id"), "$", "string").alias("_user_id"),
        ],
    ]
    types_ok = (
        J.allows(c("_type_t"), "string")
        & (c("_video_id_t") == "STRING")
        & (c("_user_id_t") == "STRING")
        & J.allows(c("_session_id_t"), "string")
        & J.allows(c("_bytes_read_t"), "integer")
    )
    version_ok = F.coalesce((c("_version_t") == "STRING") & (c("_version") == WATCH_VERSION), F.lit(False))

    def given(name: str) -> Column:
        v = c(f"_env.payload.{name}")
        return F.when(c(f"_{name}_t") == "STRING", c(f"_{name}") != "").otherwise(J.is_truthy_non_string(v))

    def text_or(v: Column, t: str, absent_default):
        return F.when(c(t).isNull(), F.lit(absent_default)).otherwise(F.try_variant_get(v, "$", "string"))

    # All that is needed of the variants is read here. Each carries the keys
    # of the whole body with it, which later projections would copy.
    steps.append(
        [
            version_ok.alias("_version_ok"),
            (given("video_id") & given("user_id")).alias("_has_keys"),
            types_ok.alias("_types_ok"),
            c("_env").isNull().alias("_malformed"),
            text_or(c("_env.type"), "_type_t", "").alias("_type"),
            text_or(c("_env.payload.session_id"), "_session_id_t", "").alias("_session_id"),
            F.when(c("_bytes_read_t").isNull(), F.lit(0).cast("long"))
            .otherwise(F.try_variant_get(c("_env.payload.bytes_read"), "$", "bigint"))
            .alias("_bytes_read"),
            F.try_variant_get(c("_env.payload.client"), "$.platform", "string").alias("_platform"),
            F.try_variant_get(c("_env.payload.client"), "$.app", "string").alias("_app"),
        ]
    )
    iso_steps, _ = iso_instant_steps(c("_ts_text"), "_parsed_ts")
    steps += iso_steps
    outcome = (
        F.when(c("_malformed"), F.lit("malformed"))
        .when(~c("_version_ok"), F.lit("unsupported_version"))
        .when(c("_payload_bad"), F.lit("bad_payload"))
        .when(~c("_has_keys"), F.lit("missing_key"))
        .when(c("_ts_t").isNotNull() & c("_parsed_ts").isNull(), F.lit("bad_timestamp"))
        .when(~c("_types_ok"), F.lit("bad_type"))
        .otherwise(F.lit(ACCEPTED))
    )
    steps.append([outcome.alias("outcome")])
    ok = c("outcome") == ACCEPTED
    steps.append(
        [F.when(ok, F.when(c("_ts_t").isNull(), now).otherwise(c("_parsed_ts"))).alias("event_ts")]
    )

    final = [
        c("outcome"),
        F.when(ok, c("_type")).alias("event_type"),
        F.when(ok, c("_video_id")).alias("video_id"),
        F.when(ok, c("_user_id")).alias("user_id"),
        F.when(ok, c("_session_id")).alias("session_id"),
        F.when(ok, c("_bytes_read")).alias("bytes_read"),
        c("event_ts"),
        F.when(ok, now).alias("ingested_at"),
        F.when(ok, utc_day(c("event_ts"))).alias("event_day"),
        F.when(ok, c("_ts_t").isNull()).alias("from_clock"),
        F.when(ok, c("_platform")).alias("client_platform"),
        F.when(ok, c("_app")).alias("client_app"),
    ]
    return steps, final
