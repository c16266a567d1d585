"""Watch ingestion: topic records -> history table rows plus a quarantine.

One narrow projection decodes and classifies every record; one shuffle on
the record key removes records landed twice (copies combine map-side). The
deduplicated result is persisted so the two writes, accepted rows to the
history table and rejects to the quarantine, share a single parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.functions.fence import fence
from tidetable.operators.watch import ACCEPTED, WATCH_REASONS, classify_watch
from tidetable.runtime import apply_job_settings, freeze_clock
from tidetable.schemas import WATCH_COLUMNS
from tidetable.sinks.tables import append_history, append_rejects
from tidetable.sources.topics import by_record


OUTCOMES = [ACCEPTED, *WATCH_REASONS]


@dataclass
class IngestCounts:
    accepted: int
    rejected: int


def validated_records(records: DataFrame, clock, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (partition, offset) records with ``outcome``, ``from_clock``,
    the history columns, the broker ``timestamp`` and, for rejects only, the
    body. ``extra`` names further columns of :func:`classify_watch` to keep.

    Copies of a record are identical, so deduplication groups on the record
    columns; the outcome and the clock flag come out of the aggregate as a
    small integer and a boolean. That keeps the aggregate hash-based (its
    buffer is fixed width) and stops the optimizer from pushing later
    filters on the outcome down into the scan, where it would inline, and
    so repeat, the whole decode; the fence does the same for filters on the
    grouping keys, such as the NULL checks a join infers.
    """
    classified = classify_watch(by_record(records), clock)
    extra = tuple(extra)
    codes = F.array_position(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("outcome"))
    slim = classified.select(
        "partition",
        "offset",
        "timestamp",
        *WATCH_COLUMNS,
        *extra,
        F.when(F.col("outcome") != ACCEPTED, F.col("value")).alias("value"),
        fence(codes).alias("_outcome_code"),
        F.col("from_clock"),
    )
    keys = [c for c in slim.columns if c not in ("_outcome_code", "from_clock")]
    deduped = slim.groupBy(*keys).agg(
        F.max("_outcome_code").alias("_outcome_code"),
        F.max("from_clock").alias("from_clock"),
    )
    outcome = F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("_outcome_code").cast("int"))
    return deduped.select(
        "partition", "offset", "timestamp", outcome.alias("outcome"), "from_clock",
        *WATCH_COLUMNS, *extra, "value",
    )


def ingest_watch(
    spark: SparkSession,
    records: DataFrame,
    history_path: str,
    quarantine_path: str,
    clock,
    batch: tuple[str, int] | None = None,
) -> IngestCounts:
    """Validate ``records`` and append accepted rows to the history table at
    ``history_path`` (which must exist) and rejects to ``quarantine_path``.

    An empty batch writes nothing. Returns the number of distinct records
    accepted and rejected. ``batch`` names a micro-batch (query name, batch
    id): each output is then written at most once for it, so a batch that a
    restarted stream runs again changes nothing.
    """
    apply_job_settings(spark)
    clock = freeze_clock(spark, clock)
    validated = validated_records(records, clock).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {
            r["accepted"]: r["n"]
            for r in validated.groupBy((F.col("outcome") == ACCEPTED).alias("accepted"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        }
        accepted, rejected = counts.get(True, 0), counts.get(False, 0)

        if accepted:
            rows = validated.where(F.col("outcome") == ACCEPTED).select(*WATCH_COLUMNS)
            append_history(spark, rows, history_path, batch)
        if rejected:
            rows = validated.where(F.col("outcome") != ACCEPTED)
            rows = rows.select("partition", "offset", F.col("outcome").alias("reason"), "value")
            append_rejects(rows, quarantine_path, batch)
    finally:
        validated.unpersist()
    return IngestCounts(accepted=accepted, rejected=rejected)
