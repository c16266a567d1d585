"""Per-key ordered steps that stay balanced when one key is huge.

A window partitioned by the key alone sends every row of a key to one task,
so a key holding a third of all rows would stall a job. These helpers
partition by (key, time bucket) instead: each bucket is ordered on its own,
and the one value a bucket needs from the past (the previous row of its
key) comes from a per-(key, bucket) summary, which has a row per bucket,
not per event, and is cheap to order per key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-length UTC time bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / (bucket_seconds * 1_000_000)).cast("long")


def previous_value(
    df: DataFrame,
    key: str,
    ts: str,
    order: list[str],
    value: str,
    out: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in
    ``order`` (which must start with the timestamp column ``ts`` and make
    rows unique within a key). NULL for a key's first row."""
    pos = F.struct(*[F.col(c) for c in order])
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(ts), bucket_seconds))
    within = Window.partitionBy(key, b).orderBy(*order)
    rows = rows.withColumn("_prev_in_bucket", F.lag(value).over(within)).withColumn(
        "_first_in_bucket", F.row_number().over(within) == 1
    )
    per_bucket = rows.groupBy(key, b).agg(F.max_by(F.col(value), pos).alias("_last_of_bucket"))
    per_bucket = per_bucket.withColumn(
        "_last_of_previous", F.lag("_last_of_bucket").over(Window.partitionBy(key).orderBy(b))
    ).drop("_last_of_bucket")
    joined = rows.join(per_bucket, [key, b], "left")
    prev = F.when(F.col("_first_in_bucket"), F.col("_last_of_previous")).otherwise(
        F.col("_prev_in_bucket")
    )
    return joined.withColumn(out, prev).drop(
        b, "_prev_in_bucket", "_first_in_bucket", "_last_of_previous"
    )


def gap_sessions(
    events: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_micros: int,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Label each interval row with the start of its inactivity session.

    Rows are intervals [``start``, ``end``] of one ``key`` (a point event has
    start = end). Ordered by start, a row opens a new session when its start
    lies more than ``gap_micros`` after the latest end seen so far for the
    key; otherwise it joins the current session. Adds ``session_start``.

    The latest end seen so far is the larger of the running maximum inside
    the row's time bucket and the maximum end of all earlier buckets, which
    comes from the per-bucket summary, so the work per task is bounded by a
    bucket's rows rather than a key's.
    """
    b = "_bucket"
    rows = events.withColumn(b, time_bucket(F.col(start), bucket_seconds))
    order = [F.col(start), F.col(end)]
    within = Window.partitionBy(key, b).orderBy(*order)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_max_end_before", F.max(F.unix_micros(F.col(end))).over(before))

    per_bucket = rows.groupBy(key, b).agg(
        F.max(F.unix_micros(F.col(end))).alias("_bucket_max_end"),
    )
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn(
        "_max_end_earlier", F.max("_bucket_max_end").over(earlier)
    )
    rows = rows.join(per_bucket.select(key, b, "_max_end_earlier"), [key, b], "left")
    latest = F.greatest(F.col("_max_end_before"), F.col("_max_end_earlier"))
    opens = latest.isNull() | (F.unix_micros(F.col(start)) - latest > gap_micros)
    rows = rows.withColumn("_opens", opens)

    # Session start: the latest opening row at or before this row. Inside
    # the bucket that is a running max; a bucket whose first rows continue a
    # session takes the last opening start of the earlier buckets.
    opening_start = F.when(F.col("_opens"), F.unix_micros(F.col(start)))
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_open_in_bucket", F.max(opening_start).over(upto))
    opens_per_bucket = rows.groupBy(key, b).agg(F.max(opening_start).alias("_last_open"))
    opens_per_bucket = opens_per_bucket.withColumn(
        "_last_open_earlier", F.max("_last_open").over(earlier)
    )
    rows = rows.join(opens_per_bucket.select(key, b, "_last_open_earlier"), [key, b], "left")
    session_start = F.coalesce(F.col("_open_in_bucket"), F.col("_last_open_earlier"))
    return rows.withColumn("session_start", F.timestamp_micros(session_start)).drop(
        b, "_max_end_before", "_max_end_earlier", "_opens", "_open_in_bucket", "_last_open_earlier"
    )


def as_of(
    events: DataFrame, versions: DataFrame, keys: list[str], ts: str, since: str, out: str, bucket_seconds: int = 3600
) -> DataFrame:
    """Add ``out``: the row of ``versions`` with the same ``keys`` and the
    latest ``since`` that is not after the event's ``ts``, as a struct; NULL
    if there is none. Null keys equal each other. ``versions`` has no two rows
    with the same keys and ``since``.

    Events and versions are ordered together within time buckets. What was
    valid when a bucket began comes from a summary with one row per bucket, so
    a key with very many events is spread over tasks, and no version is copied
    to the events' buckets.
    """
    b, row = "_bucket", F.struct(*[F.col(c) for c in versions.columns if c not in keys])
    both = events.withColumn("_event", F.lit(True)).unionByName(
        versions.select(*keys, F.col(since).alias(ts), row.alias("_row")), allowMissingColumns=True
    )
    both = both.withColumn(b, time_bucket(F.col(ts), bucket_seconds))
    within = Window.partitionBy(*keys, b).orderBy(F.col(ts), F.col("_event").asc_nulls_first())
    latest = F.last("_row", ignorenulls=True)
    found = both.withColumn("_latest", latest.over(within.rowsBetween(Window.unboundedPreceding, 0)))
    names = {k: f"_of_{k}" for k in [*keys, b]}
    summary = both.groupBy(*keys, b).agg(F.max_by("_row", F.when(F.col("_row").isNotNull(), F.col(ts))).alias("_row"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b, latest.over(earlier).alias("_earlier")).where("_earlier is not null").withColumnsRenamed(names)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(of)) for k, of in names.items()])
    found = found.where("_event").join(summary, same, "left")
    return found.select(*events.columns, F.coalesce("_latest", "_earlier").alias(out))
