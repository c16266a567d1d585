"""Rebuilt history, ingestion health, viewer reports, library sizes and
retention totals against plain loops over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from brute import classify_watch
from compare import assert_same, spark_rows
from conftest import data_dir
from test_through_time import CLOCK, messages, table, versions_of

from tidetable.plans import catalog_jobs, history_jobs, history_rebuild, ingest_health, session_load, video_jobs

SCALES = ["odd", "sf0.01"]
STARTS = {"watch.started", "WATCH_STARTED"}


@pytest.fixture(scope="module", params=SCALES)
def progress(request):
    """The records of a copy of the tables, and the log rows that took each."""
    records, ranges = list(messages(request.param, "watch_messages")), table(request.param, "ingest_ranges")
    taken = {}
    for r in records:
        taken[r["partition"], r["offset"]] = [
            g for g in ranges if g["partition"] == r["partition"] and g["start_offset"] <= r["offset"] < g["end_offset"]
        ]
    return request.param, records, ranges, taken


def due(ranges):
    ends = defaultdict(int)
    for g in ranges:
        ends[g["partition"]] = max(ends[g["partition"]], g["end_offset"])
    return ends


def test_rebuilt_history(spark, progress):
    scale, records, ranges, taken = progress
    ends, expected = due(ranges), Counter()
    for r in records:
        outcome, row = classify_watch(r["value"], CLOCK)
        by = taken[r["partition"], r["offset"]]
        if outcome == "accepted" and (by or ends[r["partition"]] > r["offset"]):
            at = min((g["ingested_at"] for g in by), default=CLOCK)
            ts = at if row["from_clock"] else row["event_ts"]
            values = [row[c] for c in ("event_type", "video_id", "user_id", "session_id", "bytes_read")]
            expected[(r["partition"], r["offset"], *values, ts, at, ts.date(), not by)] += 1
    columns = ["partition", "offset", "event_type", "video_id", "user_id", "session_id", "bytes_read", "event_ts", "ingested_at", "event_day", "replayed"]
    assert_same(spark_rows(history_rebuild.watch_history_rebuild(spark, data_dir(scale)), columns), expected)
    assert {k[-1] for k in expected} == {True, False}


def test_readers_switch_to_a_whole_generation(spark, tmp_path):
    rows = history_rebuild.watch_history_rebuild(spark, data_dir("sf0.001"))
    path = str(tmp_path / "history")
    history_rebuild.publish_history(spark, rows, path)
    before = history_rebuild.read_rebuilt(spark, path)
    history_rebuild.publish_history(spark, rows.where("partition = 0"), path)
    assert before.count() == rows.count()
    assert_same(spark_rows(history_rebuild.read_rebuilt(spark, path)), spark_rows(rows.where("partition = 0")))


def test_ingest_gaps_and_lag(spark, progress):
    scale, records, ranges, taken = progress
    ends, gaps, lags = due(ranges), Counter(), defaultdict(list)
    for r in records:
        by = taken[r["partition"], r["offset"]]
        if len(by) > 1 or (not by and ends[r["partition"]] > r["offset"]):
            gaps[r["partition"], r["offset"], r["timestamp"], len(by)] += 1
        for g in by:
            lags[g["batch_id"]].append((g["ingested_at"] - r["timestamp"]).total_seconds())
    assert_same(spark_rows(ingest_health.watch_ingest_gaps(spark, data_dir(scale))), gaps)
    found = {r["batch_id"]: r for r in ingest_health.watch_ingest_lag(spark, data_dir(scale)).collect()}
    assert found.keys() == {g["batch_id"] for g in ranges}
    for batch, row in found.items():
        of = lags[batch]
        assert row["records"] == len(of)
        if of:
            assert [row["min_lag"], row["mean_lag"], row["max_lag"]] == pytest.approx([min(of), sum(of) / len(of), max(of)])


@pytest.mark.parametrize("scale", SCALES)
def test_retention_and_next_videos(spark, scale):
    weeks, starts = defaultdict(set), defaultdict(set)
    for r in table(scale, "watch_history"):
        day = r["event_ts"].date()
        weeks[r["user_id"]].add(day - timedelta(day.weekday()))
        if r["event_type"] in STARTS:
            starts[r["user_id"]].add((r["event_ts"], r["video_id"]))
    active = Counter((min(of), (week - min(of)).days // 7) for of in weeks.values() for week in of)
    expected = Counter({(c, later, active[c, 0], n, round(n / active[c, 0], 9)): 1 for (c, later), n in active.items()})
    assert_same(spark_rows(history_jobs.viewer_retention(spark, data_dir(scale))), expected)
    steps = defaultdict(list)
    for user, of in starts.items():
        videos = [video for _, video in sorted(of)]
        for a, b in zip(videos, videos[1:]):
            if a != b:
                steps[a, b].append(user)
    expected = Counter({(a, b, len(users), len(set(users))): 1 for (a, b), users in steps.items()})
    assert_same(spark_rows(history_jobs.video_next_watched(spark, data_dir(scale))), expected)


def test_sessions_open_over_quiet_days(spark):
    at = datetime.fromisoformat
    rows = [("2024-01-01T23:00", "2024-01-04T01:00"), ("2024-01-01T23:30", "2024-01-02T00:00"), ("2024-01-04T01:00", "2024-01-04T01:00"), ("2024-01-09T00:00", "2024-01-09T00:00")]
    sessions = spark.createDataFrame(rows, "started string, ended string").selectExpr("cast(started || ':00Z' as timestamp) started", "cast(ended || ':00Z' as timestamp) ended")
    expected = [(1, 2, 2, "2024-01-01T23:30"), (2, 2, 2, "2024-01-02T00:00"), (3, 1, 1, "2024-01-03T00:00"), (4, 2, 2, "2024-01-04T01:00"), (9, 1, 1, "2024-01-09T00:00")]
    expected = Counter({(at(f"2024-01-0{d}").date(), n, peak, at(when)): 1 for d, n, peak, when in expected})
    assert_same(spark_rows(session_load.open_sessions(sessions)), expected)
    assert session_load.open_sessions(sessions.limit(0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_duration_buckets(spark, scale):
    buckets = defaultdict(list)
    for versions in versions_of(scale).values():
        _, until, _, doc = versions[-1]
        if until is None:
            seconds = doc["duration_seconds"]
            buckets[None if seconds is None else seconds // 600 * 600].append(doc["size_bytes"])
    expected = Counter({(b, len(of), sum(n or 0 for n in of), of.count(None)): 1 for b, of in buckets.items()})
    assert_same(spark_rows(video_jobs.video_duration_buckets(spark, data_dir(scale))), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_retention_frees_what_the_reports_list(spark, scale):
    tables = data_dir(scale)
    listed = Counter(r["table_uuid"] for r in table(scale, "table_snapshots"))
    expired = Counter(r["table_uuid"] for r in catalog_jobs.snapshot_expire(spark, tables).collect())
    released = defaultdict(list)
    for r in catalog_jobs.reclaimable_files(spark, tables).collect():
        released[r["table_uuid"]].append(r["file_size_bytes"])
    found = catalog_jobs.snapshot_retention_run(spark, tables).collect()
    assert sorted(r["table_uuid"] for r in found) == sorted({r["table_uuid"] for r in table(scale, "catalog_tables")})
    for r in found:
        of = r["table_uuid"]
        assert (r["expired_snapshots"], r["kept_snapshots"]) == (expired[of], listed[of] - expired[of])
        assert (r["released_files"], r["released_bytes"]) == (len(released[of]), sum(released[of]))
