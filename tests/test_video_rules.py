"""Video change routing and folding: literal cases, and the test tables
against a sequential fold written in plain Python."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from brute import classify_video as brute_video
from compare import assert_same, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from tidetable.plans.video_jobs import routed_records, synced_documents
from tidetable.schemas import DOCUMENT_COLUMNS, TOPIC_RECORD, VIDEO_DOCUMENT
from tidetable.sinks.feed import apply_feed, index_feed
from tidetable.operators.video import last_change_per_video

CLOCK = datetime(2026, 12, 1)
T0 = datetime(2026, 11, 1)


def msg(type_, **payload) -> bytes:
    return json.dumps({"type": type_, "payload": payload}).encode()


def frame(spark, bodies):
    rows = [(None, b, "video-events", 0, i, T0 + timedelta(seconds=i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def fold(spark, bodies, base=()):
    docs = spark.createDataFrame(list(base), VIDEO_DOCUMENT)
    return {r["video_id"]: r for r in synced_documents(docs, routed_records(frame(spark, bodies), F.lit(CLOCK))).collect()}


def test_route_reasons(spark):
    bodies = [
        msg("video.created", id="a"), msg("VIDEO_UPDATED", id="a"), msg("video.deleted", id="a"),
        msg("video.created"), msg("video.unknown", id="a"), msg("Video.Created", id="a"),
        b"invalid json", msg("video.created", id=5), msg("video.created", id=1.5),
        msg("video.created", id="a", title=3), msg("video.deleted", id="a", title=3),
        json.dumps({"payload": None}).encode(), msg("video.created", id=0), msg("video.created", id="0"),
    ]
    got = {r["offset"]: (r["action"], r["reason"], r["video_id"])
           for r in routed_records(frame(spark, bodies), F.lit(CLOCK)).collect()}
    assert got == {
        0: ("upsert", None, "a"), 1: ("upsert", None, "a"), 2: ("delete", None, "a"),
        3: ("skip", "missing_key", None), 4: ("skip", "unknown_type", "a"),
        5: ("skip", "unknown_type", "a"), 6: ("skip", "malformed", None),
        7: ("upsert", None, "5"), 8: ("skip", "bad_type", "1.5"), 9: ("skip", "bad_type", "a"),
        10: ("delete", None, "a"), 11: ("skip", "bad_payload", None),
        12: ("skip", "missing_key", None), 13: ("upsert", None, "0"),
    }


def test_fold_rules(spark):
    full = dict(id="v", title="T", description="D", duration_seconds=300, size_bytes=12345,
                upload_status="completed", created_at="c", updated_at="u")
    docs = fold(spark, [msg("video.created", **full), msg("video.updated", id="v", title="T2")])
    assert docs["v"]["title"] == "T2" and docs["v"]["description"] == "" and docs["v"]["size_bytes"] is None
    docs = fold(spark, [msg("video.created", id="v"), msg("video.deleted", id="v"), msg("VIDEO_UPDATED", id="v", title="back")])
    assert docs["v"]["title"] == "back"
    docs = fold(spark, [msg("video.created", id="v", title="x"), msg("video.unknown", id="v", title="y")])
    assert docs["v"]["title"] == "x"
    docs = fold(spark, [msg("video.created", id="v", updated_at="2026-11-02"), msg("video.updated", id="v", updated_at="2020-01-01")])
    assert docs["v"]["updated_at"] == "2020-01-01"
    docs = fold(spark, [msg("video.deleted", id="never")])
    assert docs == {}
    docs = fold(spark, [msg("video.created", id="v", title=None)])
    assert docs["v"]["title"] is None and docs["v"]["indexed_at"] == CLOCK
    base = [("old", "t", "d", 1, 2, "s", None, None, T0)]
    docs = fold(spark, [msg("video.deleted", id="old")], base)
    assert docs == {}


def _python_fold(records, base, clock):
    state = {d["video_id"]: d for d in base}
    for rec in sorted(records.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        action, _, vid, doc = brute_video(rec["value"], clock)
        if action == "upsert":
            state[vid] = doc
        elif action == "delete":
            state.pop(vid, None)
    return state


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_sequential_fold(spark, scale):
    d = data_dir(scale)
    records = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{d}/video_messages.parquet").to_pylist()}
    base = pq.read_table(f"{d}/video_documents.parquet").to_pylist()
    expected = _python_fold(records, base, CLOCK)
    docs_df = spark.read.schema(VIDEO_DOCUMENT).parquet(f"{d}/video_documents.parquet")
    routed = routed_records(spark.read.schema(TOPIC_RECORD).parquet(f"{d}/video_messages.parquet"), F.lit(CLOCK))
    got = synced_documents(docs_df, routed)
    from collections import Counter
    from compare import _norm
    exp = Counter(tuple(_norm(doc[c]) for c in DOCUMENT_COLUMNS) for doc in expected.values())
    assert_same(spark_rows(got, DOCUMENT_COLUMNS), exp, scale)
    # The feed replayed onto the old documents gives the same state, twice over.
    net = last_change_per_video(routed.where(F.col("action") != "skip"))
    feed = index_feed(net, "videos")
    once = apply_feed(docs_df, feed)
    assert_same(spark_rows(once, DOCUMENT_COLUMNS), exp, "feed once")
    assert_same(spark_rows(apply_feed(once, feed), DOCUMENT_COLUMNS), exp, "feed twice")


def _ordered_changes(d):
    records = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{d}/video_messages.parquet").to_pylist()}
    out = []
    for rec in sorted(records.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        action, _, vid, _ = brute_video(rec["value"], CLOCK)
        if action != "skip":
            out.append((vid, action, rec["timestamp"].replace(tzinfo=None)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_reports_match_plain_rules(spark, scale):
    from tidetable.plans import video_jobs

    d = data_dir(scale)
    changes = _ordered_changes(d)
    history, returns = {}, {}
    for vid, action, ts in changes:
        h = history.setdefault(vid, {"upserts": 0, "deletes": 0, "first": ts, "last": ts, "final": None, "prev": None})
        h["upserts" if action == "upsert" else "deletes"] += 1
        h["first"], h["last"] = min(h["first"], ts), max(h["last"], ts)
        if action == "upsert" and h["prev"] == "delete":
            r = returns.setdefault(vid, [0, ts])
            r[0] += 1
        h["prev"] = h["final"] = action
    got = {r["video_id"]: r for r in video_jobs.video_change_history(spark, d).collect()}
    assert set(got) == set(history)
    for vid, h in history.items():
        g = got[vid]
        assert (g["upserts"], g["deletes"], g["first_seen"], g["last_seen"], g["final"]) == (
            h["upserts"], h["deletes"], h["first"], h["last"], "live" if h["final"] == "upsert" else "deleted")
    got_returns = {r["video_id"]: [r["returns"], r["first_return"]] for r in video_jobs.video_resurrections(spark, d).collect()}
    assert got_returns == returns
    before = {r["video_id"] for r in pq.read_table(f"{d}/video_documents.parquet").to_pylist()}
    expected_diff = {}
    for vid, h in history.items():
        if h["final"] == "upsert":
            expected_diff[vid] = "updated" if vid in before else "inserted"
        elif vid in before:
            expected_diff[vid] = "deleted"
    assert {r["video_id"]: r["change"] for r in video_jobs.video_state_diff(spark, d).collect()} == expected_diff


def test_feed_round_trip(spark, tmp_path):
    from tidetable.sinks.feed import read_feed, write_feed

    bodies = [msg("video.created", id="a", title="té", duration_seconds=5), msg("video.deleted", id="b"),
              msg("video.created", id="c", description=None)]
    net = last_change_per_video(routed_records(frame(spark, bodies), F.lit(CLOCK)).where("action != 'skip'"))
    feed = index_feed(net, "videos")
    write_feed(feed, str(tmp_path / "feed"))
    text = "".join(p.read_text() for p in (tmp_path / "feed").glob("*.json"))
    assert '"description":null' in text and '"action":"delete"' in text
    assert_same(spark_rows(read_feed(spark, str(tmp_path / "feed"))), spark_rows(feed), "feed")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_applied_changes_match_plain_rules(spark, scale):
    from collections import Counter

    from compare import _norm
    from tidetable.plans import video_jobs

    d = data_dir(scale)
    records = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{d}/video_messages.parquet").to_pylist()}
    base = pq.read_table(f"{d}/video_documents.parquet").to_pylist()

    def having(action):
        return {k: r for k, r in records.items() if brute_video(r["value"], CLOCK)[0] == action}

    for job, changes in ((video_jobs.video_upsert_apply, having("upsert")), (video_jobs.video_delete_apply, having("delete"))):
        expected = Counter(tuple(_norm(doc[c]) for c in DOCUMENT_COLUMNS) for doc in _python_fold(changes, base, CLOCK).values())
        assert_same(spark_rows(job(spark, d), DOCUMENT_COLUMNS), expected, job.__name__)

    totals = {}
    for doc in _python_fold(records, base, CLOCK).values():
        t = totals.setdefault(doc["upload_status"], [0, 0, 0, 0])
        for i, n in enumerate((1, doc["description"] == "", doc["duration_seconds"] or 0, doc["size_bytes"] or 0)):
            t[i] += n
    assert {r[0]: list(r[1:]) for r in video_jobs.video_library_totals(spark, d).collect()} == totals
