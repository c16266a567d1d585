"""Table writes and upkeep: appends need an existing table, empty batches
write nothing, provisioning repeats safely, compaction keeps every row, and
the sketch-based reports stay within their error bounds."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date, datetime

import pytest
from compare import assert_same, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from tidetable.plans import history_jobs
from tidetable.plans.ingest import ingest_watch
from tidetable.plans import upkeep
from tidetable.plans.upkeep import compact_history, provision_tables, repair_history
from tidetable.schemas import TOPIC_RECORD, WATCH_COLUMNS, WATCH_ROW
from tidetable.sinks.tables import append_history, create_history_table, history_files, read_history

CLOCK = "2026-12-01T00:00:00Z"


def test_append_needs_existing_table(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/watch_history.parquet")
    with pytest.raises(FileNotFoundError):
        append_history(spark, rows, os.path.join(tempfile.mkdtemp(), "missing"))


def test_empty_batch_writes_nothing(spark):
    work = tempfile.mkdtemp()
    history = create_history_table(spark, f"{work}/h")
    empty = spark.createDataFrame([], TOPIC_RECORD)
    counts = ingest_watch(spark, empty, history, f"{work}/q", CLOCK)
    assert (counts.accepted, counts.rejected) == (0, 0)
    assert not glob.glob(f"{history}/**/*.parquet", recursive=True)
    assert not os.path.exists(f"{work}/q")


def test_append_keeps_existing_rows_and_partitions_by_event_day(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp()
    history = create_history_table(spark, f"{work}/h")
    old = spark.read.parquet(f"{d}/watch_history.parquet")
    append_history(spark, old, history)
    ingest_watch(spark, spark.read.schema(TOPIC_RECORD).parquet(f"{d}/watch_messages.parquet"), history, f"{work}/q", CLOCK)
    table = read_history(spark, history)
    assert table.count() > old.count()
    assert table.where(F.to_date(F.col("event_ts")) != F.col("event_day")).count() == 0
    fresh = create_history_table(spark, f"{work}/fresh")
    ingest_watch(spark, spark.read.schema(TOPIC_RECORD).parquet(f"{d}/watch_messages.parquet"), fresh, f"{work}/q2", CLOCK)
    expected = spark_rows(old, WATCH_COLUMNS) + spark_rows(read_history(spark, fresh), WATCH_COLUMNS)
    assert_same(spark_rows(table, WATCH_COLUMNS), expected, "old rows and new ones")
    for f in glob.glob(f"{history}/*/event_day=*/*.parquet"):
        assert ".zstd." in os.path.basename(f)


def test_provision_is_idempotent(spark):
    work = tempfile.mkdtemp()
    first = provision_tables(spark, f"{work}/t", namespace="upkeep_test")
    again = provision_tables(spark, f"{work}/other", namespace="upkeep_test")
    assert [r[0] for r in first.collect()] == [r[0] for r in again.collect()]
    loc = [r for r in again.collect() if r["col_name"] == "Location"][0]["data_type"]
    assert loc.endswith(f"{work}/t")


def test_compaction_keeps_rows_and_merges_files(spark):
    d = data_dir("sf0.01")
    work = tempfile.mkdtemp()
    rows = spark.read.parquet(f"{d}/watch_history.parquet").select(*WATCH_COLUMNS)
    work += "/with space"
    table = f"{work}/t"
    rows.withColumn("_p", (F.rand(1) * 4).cast("int")).repartition(64, "event_day", "_p").drop("_p") \
        .write.partitionBy("event_day").parquet(f"{table}/commit=first")
    before = history_files(spark, table).count()
    result = compact_history(spark, table)
    assert result.days and history_files(spark, table).count() < before
    assert_same(spark_rows(read_history(spark, table)), spark_rows(rows), "rows")
    assert compact_history(spark, table).days == []  # nothing new, nothing to do
    # Rows appended to a compacted day stay visible, and only that day is taken again.
    late = rows.where(F.col("event_day") == result.days[0]).limit(5)
    append_history(spark, late, table)
    both = spark_rows(rows.unionByName(late))
    assert_same(spark_rows(read_history(spark, table)), both, "rows with late appends")
    assert compact_history(spark, table).days == [result.days[0]]
    assert_same(spark_rows(read_history(spark, table)), both, "rows after the second run")
    plan = read_history(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan  # replaced files are not read at all


def test_large_files_and_rows_appended_meanwhile_stay(spark, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/watch_history.parquet").select(*WATCH_COLUMNS)
    table = create_history_table(spark, str(tmp_path / "t"))
    for _ in range(2):
        append_history(spark, rows, table)
    assert compact_history(spark, table, target_bytes=1).days == []

    def check_late(*found):
        append_history(spark, rows, table)  # ingestion goes on during the run
        return same(*found)

    same = upkeep._same_rows
    monkeypatch.setattr(upkeep, "_same_rows", check_late)
    assert compact_history(spark, table).days
    assert_same(spark_rows(read_history(spark, table)), spark_rows(rows.union(rows).union(rows)))
    monkeypatch.setattr(upkeep, "_same_rows", lambda *_: False)
    with pytest.raises(RuntimeError):
        compact_history(spark, table)
    assert read_history(spark, table).count() == 3 * rows.count()


def test_repair_keeps_the_first_of_each_copy(spark, tmp_path):
    at, day = datetime(2026, 11, 2, 3), date(2026, 11, 2)
    event = ["Start", "v", "u", None, None, at]
    rows = [(*event, at, day), (*event, at.replace(hour=5), day), ("start", *event[1:], at, day)]
    clean = ("x", "v", "u", "", 1, at.replace(day=3), at, date(2026, 11, 3))
    unknown = ("x", "v", "u", "", 1, None, None, None)
    table = create_history_table(spark, str(tmp_path / "t"))
    for row in [*rows, clean, unknown]:
        append_history(spark, spark.createDataFrame([row], WATCH_ROW), table)
    untouched = {r["path"] for r in history_files(spark, table).where(F.coalesce(F.col("event_day") != day, F.lit(True))).collect()}
    assert repair_history(spark, table) == [day]
    assert untouched <= {r["path"] for r in history_files(spark, table).collect()}
    assert_same(spark_rows(read_history(spark, table)), spark_rows(spark.createDataFrame([rows[0], rows[2], clean, unknown], WATCH_ROW)))
    assert repair_history(spark, table) == []
    append_history(spark, spark.createDataFrame([unknown], WATCH_ROW), table)
    assert repair_history(spark, table) == [None]
    assert read_history(spark, table).count() == 4


def test_sketches_within_bounds(spark):
    d = data_dir("sf0.1")
    hist = spark.read.parquet(f"{d}/watch_history.parquet")
    exact = {r["event_day"]: r["n"] for r in hist.groupBy("event_day").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in history_jobs.approx_daily_active_users(spark, d).collect():
        e = exact[r["event_day"]]
        assert abs(r["users_estimate"] - e) <= (5 if e <= 100 else 0.05 * e)
    exact_v = {r["video_id"]: r["n"] for r in hist.groupBy("video_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got_v = {r["video_id"]: r["viewers_estimate"] for r in history_jobs.approx_video_viewers(spark, d).collect()}
    assert set(got_v) == set(exact_v)
    for v, e in exact_v.items():
        assert abs(got_v[v] - e) <= max(2, 0.05 * e)
    n = hist.count()
    counts = {r["video_id"]: r["c"] for r in hist.groupBy("video_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = {r["video_id"]: r["events_estimate"] for r in history_jobs.approx_top_videos(spark, d).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[v] >= 0.005 * n and abs(top[v] - counts[v]) <= 0.001 * n for v in top)
    for r in history_jobs.approx_bytes_quantiles(spark, d).collect():
        vals = sorted(x["bytes_read"] for x in hist.where((F.col("event_day") == r["event_day"]) & F.col("bytes_read").isNotNull()).collect())
        assert r["n"] == len(vals) and r["p50"] <= r["p90"] <= r["p99"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = vals.index(got), len(vals) - 1 - vals[::-1].index(got)
            assert lo - 0.01 * len(vals) <= q * len(vals) <= hi + 1 + 0.01 * len(vals)


def test_clock_setting(spark):
    from tidetable.runtime import processing_clock

    spark.conf.set("spark.tidetable.clock", "2030-01-01T00:00:00Z")
    try:
        assert spark.range(1).select(processing_clock(spark)).first()[0] == datetime(2030, 1, 1)
    finally:
        spark.conf.unset("spark.tidetable.clock")
