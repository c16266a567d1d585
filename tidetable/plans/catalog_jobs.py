"""Table upkeep reports over catalog metadata: inventory, profiles,
compaction candidates, snapshot expiry, reclaimable and orphaned files, and
snapshot lineage.

The metadata arrives as three tables: one row per catalog table, per listed
snapshot and per data file. File-in-snapshot membership is resolved with
running counts over each table's snapshot chain and equi-joins on snapshot
ids (see :mod:`tidetable.operators.snapshots`), never by pairing files with
snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.operators.snapshots import (
    current_files,
    files_with_counts,
    property_value,
    with_running_counts,
)
from tidetable.runtime import apply_job_settings, processing_clock, run_folder, shared_root
from tidetable.schemas import SNAPSHOT_MAX_AGE_MS, TARGET_FILE_BYTES
from tidetable.sinks.commits import write_once
from tidetable.sources import tables as src

MAX_AGE_PROPERTY = "history.expire.max-snapshot-age-ms"


def _meta(spark: SparkSession, tables_dir: str):
    apply_job_settings(spark)
    return (
        src.catalog_tables(spark, tables_dir),
        src.table_snapshots(spark, tables_dir),
        src.data_files(spark, tables_dir),
    )


def _live_totals(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    return current_files(snapshots, files).groupBy("table_uuid").agg(
        F.count(F.lit(1)).alias("live_files"),
        F.sum("record_count").alias("live_records"),
        F.sum("file_size_bytes").alias("live_bytes"),
    )


def table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog table with its column count, snapshot count and the
    files, records and bytes of its current snapshot (NULL for plain Parquet
    folders, which have no snapshots)."""
    tables, snapshots, files = _meta(spark, tables_dir)
    counts = snapshots.groupBy("table_uuid").agg(F.count(F.lit(1)).alias("_snapshots"))
    joined = tables.join(counts, "table_uuid", "left").join(
        _live_totals(snapshots, files), "table_uuid", "left"
    )
    snapshot_table = F.col("format") != "parquet"

    def figure(c: str):
        return F.when(snapshot_table, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)

    return joined.select(
        "namespace",
        "table_name",
        "format",
        F.size("columns").alias("column_count"),
        F.when(snapshot_table, F.coalesce(F.col("_snapshots"), F.lit(0))).cast("long").alias("snapshots"),
        figure("live_files"),
        figure("live_records"),
        figure("live_bytes"),
    )


def storage_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables, live files, records and bytes per catalog namespace."""
    tables, snapshots, files = _meta(spark, tables_dir)
    joined = tables.select("namespace", "table_uuid").join(
        _live_totals(snapshots, files), "table_uuid", "left"
    )
    return joined.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("tables"),
        F.coalesce(F.sum("live_files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.sum("live_records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum("live_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def profile_of(snapshots: DataFrame, files: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Files, records, bytes and small files per (table, partition day) of
    the current snapshots."""
    small = F.col("file_size_bytes") < target_bytes
    return (
        current_files(snapshots, files)
        .groupBy("table_uuid", "partition_day")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("record_count").alias("records"),
            F.sum("file_size_bytes").alias("bytes"),
            F.sum(F.when(small, 1).otherwise(0)).cast("long").alias("small_files"),
        )
    )


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-snapshot files, records, bytes and small files per table and
    partition day: the input for compaction decisions."""
    _, snapshots, files = _meta(spark, tables_dir)
    return profile_of(snapshots, files)


def compaction_candidates(
    spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_FILE_BYTES, min_files: int = 2
) -> DataFrame:
    """Partitions whose current snapshot holds at least ``min_files`` files
    below the target size."""
    _, snapshots, files = _meta(spark, tables_dir)
    small = current_files(snapshots, files).where(F.col("file_size_bytes") < target_bytes)
    return (
        small.groupBy("table_uuid", "partition_day")
        .agg(
            F.count(F.lit(1)).alias("small_files"),
            F.sum("file_size_bytes").alias("small_bytes"),
            F.sum("record_count").alias("records"),
        )
        .where(F.col("small_files") >= min_files)
    )


def expiring_flags(tables: DataFrame, snapshots: DataFrame, clock) -> DataFrame:
    """Listed snapshots with ``expiring``: not current and committed before
    the clock minus the table's snapshot age limit (its property, else five
    days)."""
    limit_ms = F.coalesce(
        property_value(F.col("properties"), MAX_AGE_PROPERTY).try_cast("long"),
        F.lit(SNAPSHOT_MAX_AGE_MS),
    )
    limits = tables.select("table_uuid", limit_ms.alias("_limit_ms"))
    limit_micros = F.coalesce(F.col("_limit_ms"), F.lit(SNAPSHOT_MAX_AGE_MS)) * 1000
    cutoff = F.unix_micros(clock) - limit_micros
    return (
        snapshots.join(limits, "table_uuid", "left")
        .withColumn("expiring", ~F.col("is_current") & (F.unix_micros("committed_at") < cutoff))
        .drop("_limit_ms")
    )


def snapshot_expire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that expire now: older than their table's age limit and not
    current. A newer snapshot abandoned by a rollback expires by age too."""
    tables, snapshots, _ = _meta(spark, tables_dir)
    flagged = expiring_flags(tables, snapshots, processing_clock(spark))
    return flagged.where("expiring").select("table_uuid", "snapshot_id", "committed_at")


def reclaimable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that expiry makes unreachable: in some expiring snapshot and in
    no kept one. Never a file of a current snapshot, which is always kept."""
    tables, snapshots, files = _meta(spark, tables_dir)
    flagged = expiring_flags(tables, snapshots, processing_clock(spark))
    counted = with_running_counts(flagged, {"expiring": F.col("expiring"), "kept": ~F.col("expiring")})
    with_counts = files_with_counts(files, counted, ["expiring", "kept"])
    return with_counts.where((F.col("expiring_in") > 0) & (F.col("kept_in") == 0)).select(
        "table_uuid", "file_path", "file_size_bytes"
    )


def expire_snapshots(tables: DataFrame, snapshots: DataFrame, files: DataFrame, clock, metadata_path: str) -> DataFrame:
    """Carry out the expiry and report it, one row for each table.

    The snapshots that stay become the new metadata, committed to
    ``metadata_path``/snapshots in one step. Only then are the files that no
    kept snapshot holds listed in ``metadata_path``/released, for deletion.
    The next run starts from the new metadata and finds nothing to expire at
    the same clock.
    """
    spark = tables.sparkSession
    flagged = expiring_flags(tables, snapshots, clock)
    kept = flagged.where("not expiring").select(*snapshots.columns)
    write_once(spark, f"{metadata_path}/snapshots", kept.write.parquet)
    counted = with_running_counts(flagged, {"expiring": F.col("expiring"), "kept": ~F.col("expiring")})
    held = files_with_counts(files, counted, ["expiring", "kept"])
    released = (F.col("expiring_in") > 0) & (F.col("kept_in") == 0)
    write_once(spark, f"{metadata_path}/released", held.where(released).select("table_uuid", "file_path", "file_size_bytes").write.parquet)
    of_snapshots = flagged.groupBy("table_uuid").agg(F.count_if("expiring").alias("expired_snapshots"), F.count_if(~F.col("expiring")).alias("kept_snapshots"))
    of_files = held.groupBy("table_uuid").agg(
        F.count_if(released).alias("released_files"),
        F.sum(F.when(released, F.col("file_size_bytes"))).alias("released_bytes"),
        F.count_if(F.col("kept_in") > 0).alias("kept_files"),
        F.sum(F.when(F.col("kept_in") > 0, F.col("file_size_bytes"))).alias("kept_bytes"),
    )
    report = tables.select("table_uuid").join(of_snapshots, "table_uuid", "left").join(of_files, "table_uuid", "left")
    return report.na.fill(0)


def snapshot_retention_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expire the snapshots of every table and report what that frees."""
    tables, snapshots, files = _meta(spark, tables_dir)
    return expire_snapshots(tables, snapshots, files, processing_clock(spark), run_folder(spark, "retention"))


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that no listed snapshot of their table holds any more."""
    _, snapshots, files = _meta(spark, tables_dir)
    counted = with_running_counts(snapshots, {"listed": F.lit(True)})
    with_counts = files_with_counts(files, counted, ["listed"])
    return with_counts.where(F.col("listed_in") == 0).select(
        "table_uuid", "file_path", "file_size_bytes", "removed_snapshot_id"
    )


def snapshot_commit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits, appends, records and files added per table and UTC day."""
    _, snapshots, _ = _meta(spark, tables_dir)
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("committed_at") / 86_400_000_000).cast("int")
    )
    return snapshots.groupBy("table_uuid", day.alias("commit_day")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum(F.when(F.col("operation") == "append", 1).otherwise(0)).cast("long").alias("appends"),
        F.coalesce(F.sum("summary.added_records"), F.lit(0)).cast("long").alias("added_records"),
        F.coalesce(F.sum("summary.added_files"), F.lit(0)).cast("long").alias("added_files"),
    )


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly records spread over partition days per table: the
    largest day against the mean."""
    _, snapshots, files = _meta(spark, tables_dir)
    per_day = (
        current_files(snapshots, files)
        .where(F.col("partition_day").isNotNull())
        .groupBy("table_uuid", "partition_day")
        .agg(F.sum("record_count").alias("records"))
    )
    return (
        per_day.groupBy("table_uuid")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.max("records").alias("max_records"),
            F.avg("records").cast("double").alias("mean_records"),
        )
        .withColumn("skew", (F.col("max_records") / F.col("mean_records")).cast("double"))
    )


def describe_table(
    spark: SparkSession, tables_dir: str, namespace: str, table_name: str
) -> DataFrame:
    """One row per column of a catalog table, with its location, partition
    spec, properties and snapshot count repeated on each row (snapshots NULL
    for plain Parquet folders). No rows when the table does not exist."""
    tables, snapshots, _ = _meta(spark, tables_dir)
    table = tables.where((F.col("namespace") == namespace) & (F.col("table_name") == table_name))
    counts = snapshots.groupBy("table_uuid").agg(F.count(F.lit(1)).alias("_snapshots"))
    joined = table.join(counts, "table_uuid", "left")
    return joined.select(
        "location",
        "partition_spec",
        "properties",
        F.when(F.col("format") != "parquet", F.coalesce(F.col("_snapshots"), F.lit(0)))
        .cast("long")
        .alias("snapshots"),
        F.posexplode("columns").alias("_pos", "_col"),
    ).select(
        "location",
        "partition_spec",
        "properties",
        "snapshots",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_col.name").alias("column_name"),
        F.col("_col.type").alias("column_type"),
        F.col("_col.nullable").alias("nullable"),
    )


def table_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description of the watch history table, ``analytics.watch_history``."""
    return describe_table(spark, tables_dir, "analytics", "watch_history")


def snapshot_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's snapshot lineage: from its current snapshot (depth 0)
    back through parent links until a parent is missing or not listed.

    Binary lifting: jump tables J_k (the ancestor 2^k links up) are built by
    joining J_(k-1) with itself, and the walk from each current snapshot is
    expanded one bit at a time, highest first. A chain of L links takes
    about 2 log2(L) joins over the snapshot table, instead of one job per
    link. Each round's table is checkpointed to the shared checkpoint
    folder, which cuts its lineage: a self-join of a self-join would
    otherwise double the plan every round.
    """
    _, snapshots, _ = _meta(spark, tables_dir)
    shared_root(spark)
    nodes = snapshots.select("snapshot_id", "table_uuid", "parent_id", "is_current")
    listed = nodes.select(F.col("snapshot_id").alias("parent_id"), F.lit(True).alias("_listed"))
    jump = (
        nodes.join(listed, "parent_id", "left")
        .select("snapshot_id", F.when(F.col("_listed"), F.col("parent_id")).alias("up"))
        .checkpoint()
    )
    jumps = []
    # A chain is no longer than its table has snapshots.
    longest = snapshots.groupBy("table_uuid").count().agg(F.max("count")).first()[0] or 0
    while not jump.where(F.col("up").isNotNull()).isEmpty():
        if 2 ** len(jumps) > longest:
            raise ValueError("the parent links of a table's snapshots form a cycle")
        jumps.append(jump)
        nxt = jump.select(F.col("snapshot_id").alias("_mid"), F.col("up").alias("_up2"))
        jump = (
            jump.join(nxt, F.col("up") == F.col("_mid"), "left")
            .select("snapshot_id", F.col("_up2").alias("up"))
            .checkpoint()
        )
    walk = nodes.where("is_current").select("table_uuid", "snapshot_id", F.lit(0).alias("depth"))
    for k in reversed(range(len(jumps))):
        step = (
            walk.join(jumps[k], "snapshot_id")
            .where(F.col("up").isNotNull())
            .select("table_uuid", F.col("up").alias("snapshot_id"), (F.col("depth") + 2**k).alias("depth"))
        )
        walk = walk.unionByName(step).checkpoint()
    return walk.select("table_uuid", "snapshot_id", F.col("depth").cast("int").alias("depth"))
