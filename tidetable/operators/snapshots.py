"""Which data files belong to which table snapshots, without pairing them.

A table's listed snapshots form a chain ordered by ``sequence_number``. A
file is in snapshot S when it was added by S or an earlier snapshot (an
adding snapshot that is no longer listed counts as older than all listed
ones) and not removed by S or an earlier one; a file whose removing snapshot
is no longer listed is in no listed snapshot. So a file's snapshots are the
listed sequence numbers in the half-open interval [added, removed).

Counting snapshots of a kind (kept, expiring, current) inside that interval
needs no file x snapshot pairing: each snapshot carries the running count of
snapshots of the kind strictly before it, and a file joins its adding and
removing snapshot by id, an equi-join, to subtract the two counts. The only
ordered step runs over snapshots per table, which are few next to files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_counts(snapshots: DataFrame, kinds: dict[str, Column]) -> DataFrame:
    """Add, for each named boolean ``kinds`` column, ``<name>_before`` (the
    number of the table's snapshots of that kind with a smaller sequence
    number) and ``<name>_total`` (all of the table's snapshots of that kind).
    """
    chain = Window.partitionBy("table_uuid").orderBy("sequence_number")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("table_uuid")
    out = snapshots
    for name, cond in kinds.items():
        flag = F.when(cond, 1).otherwise(0)
        out = out.withColumn(f"{name}_before", F.coalesce(F.sum(flag).over(before), F.lit(0)))
        out = out.withColumn(f"{name}_total", F.sum(flag).over(whole))
    return out


def files_with_counts(files: DataFrame, counted: DataFrame, kinds: list[str]) -> DataFrame:
    """Add ``<kind>_in`` to each file: how many snapshots of each kind hold it.

    ``counted`` is the output of :func:`with_running_counts`. A file removed
    by a snapshot no longer listed is in no snapshot (every count is 0).
    """
    cols = [f"{k}_before" for k in kinds]
    added = counted.select(
        F.col("snapshot_id").alias("added_snapshot_id"), *[F.col(c).alias(f"_a_{c}") for c in cols]
    )
    removed = counted.select(
        F.col("snapshot_id").alias("removed_snapshot_id"),
        F.lit(True).alias("_removed_listed"),
        *[F.col(c).alias(f"_r_{c}") for c in cols],
    )
    totals = counted.groupBy("table_uuid").agg(*[F.max(f"{k}_total").alias(f"_t_{k}") for k in kinds])
    joined = (
        files.join(added, "added_snapshot_id", "left")
        .join(removed, "removed_snapshot_id", "left")
        .join(totals, "table_uuid", "left")
    )
    out = joined
    gone = F.col("removed_snapshot_id").isNotNull() & F.col("_removed_listed").isNull()
    for k in kinds:
        upper = F.when(F.col("removed_snapshot_id").isNull(), F.col(f"_t_{k}")).otherwise(
            F.col(f"_r_{k}_before")
        )
        lower = F.coalesce(F.col(f"_a_{k}_before"), F.lit(0))
        count = F.when(gone, F.lit(0)).otherwise(F.coalesce(upper - lower, F.lit(0)))
        out = out.withColumn(f"{k}_in", F.greatest(count, F.lit(0)).cast("long"))
    drop = [c for c in out.columns if c.startswith(("_a_", "_r_", "_t_"))] + ["_removed_listed"]
    return out.drop(*drop)


def current_files(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Files in the current snapshot (``is_current``) of their table."""
    counted = with_running_counts(snapshots, {"current": F.col("is_current")})
    return files_with_counts(files, counted, ["current"]).where(F.col("current_in") > 0).drop(
        "current_in"
    )


def property_value(properties: Column, key: str) -> Column:
    """Value of ``key`` in a key/value property array (NULL when absent)."""
    found = F.filter(properties, lambda p: p["key"] == key)
    return F.get(found, 0)["value"]
