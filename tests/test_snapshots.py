"""File-in-snapshot membership, retention and lineage on small made-up
catalogs, against a direct pairing of files with snapshots."""

from __future__ import annotations

import random

import pytest
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidetable.operators.snapshots import files_with_counts, with_running_counts
from tidetable.plans.catalog_jobs import expiring_flags



def _clock(text):
    return F.lit(text).cast("timestamp")


def test_retention_case(spark):
    snaps = spark.createDataFrame(
        [
            (1, "t", 1, datetime(2024, 1, 20), False),
            (2, "t", 2, datetime(2024, 1, 22), False),
            (3, "t", 3, datetime(2024, 1, 27), False),
            (4, "t", 4, datetime(2024, 1, 31), True),
        ],
        "snapshot_id long, table_uuid string, sequence_number long, committed_at timestamp, is_current boolean",
    )
    files = spark.createDataFrame(
        [("a", "t", 1, 2), ("b", "t", 2, 3), ("c", "t", 2, 4), ("d", "t", 3, None), ("e", "t", 4, None)],
        "file_path string, table_uuid string, added_snapshot_id long, removed_snapshot_id long",
    )
    tables = spark.createDataFrame([("t", [])], "table_uuid string, properties array<struct<key:string,value:string>>")

    def reclaimable(clock):
        flagged = expiring_flags(tables, snaps, clock)
        counted = with_running_counts(flagged, {"exp": F.col("expiring"), "kept": ~F.col("expiring")})
        out = files_with_counts(files, counted, ["exp", "kept"])
        return sorted(r["file_path"] for r in out.where("exp_in > 0 AND kept_in = 0").collect())

    assert reclaimable(_clock("2024-02-01T00:00:00Z")) == ["a", "b"]
    assert reclaimable(_clock("2025-02-01T00:00:00Z")) == ["a", "b", "c"]


def test_membership_matches_pairing(spark):
    rnd = random.Random(5)
    snaps, files = [], []
    sid = 100
    for t in range(4):
        seqs = []
        for seq in range(1, rnd.randint(2, 12)):
            sid += 1
            if rnd.random() < 0.8:  # some snapshots already expired: not listed
                snaps.append((sid, f"t{t}", seq, datetime(2024, 1, 1) + timedelta(days=seq), False))
            seqs.append((sid, seq))
        listed = [s for s in snaps if s[1] == f"t{t}"]
        if listed:
            cur = rnd.choice(listed)
            snaps[snaps.index(cur)] = cur[:4] + (True,)
        for f in range(30):
            a = rnd.choice(seqs)
            later = [s for s in seqs if s[1] > a[1]]
            r = rnd.choice(later)[0] if later and rnd.random() < 0.5 else None
            files.append((f"t{t}-f{f}", f"t{t}", a[0], r))
    sdf = spark.createDataFrame(
        snaps, "snapshot_id long, table_uuid string, sequence_number long, committed_at timestamp, is_current boolean"
    )
    fdf = spark.createDataFrame(files, "file_path string, table_uuid string, added_snapshot_id long, removed_snapshot_id long")
    counted = with_running_counts(sdf, {"listed": F.lit(True), "current": F.col("is_current")})
    got = {r["file_path"]: (r["listed_in"], r["current_in"]) for r in files_with_counts(fdf, counted, ["listed", "current"]).collect()}
    by_id = {s[0]: s for s in snaps}
    for path, table, added, removed in files:
        holders = []
        for s in snaps:
            if s[1] != table:
                continue
            a_ok = added not in by_id or by_id[added][2] <= s[2]
            r_ok = removed is None or (removed in by_id and by_id[removed][2] > s[2])
            if a_ok and r_ok:
                holders.append(s)
        assert got[path] == (len(holders), sum(1 for s in holders if s[4])), path


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_reclaimable_never_live(spark, scale):
    from conftest import data_dir

    from tidetable.operators.snapshots import current_files
    from tidetable.plans.catalog_jobs import orphan_files, reclaimable_files

    d = data_dir(scale)
    snaps = spark.read.parquet(f"{d}/table_snapshots.parquet")
    files = spark.read.parquet(f"{d}/data_files.parquet")
    live = {r["file_path"] for r in current_files(snaps, files).select("file_path").collect()}
    reclaim = {r["file_path"] for r in reclaimable_files(spark, d).collect()}
    orphans = {r["file_path"] for r in orphan_files(spark, d).collect()}
    assert not (reclaim & live) and not (orphans & live) and not (reclaim & orphans)
