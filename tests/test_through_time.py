"""Versions, enrichment, upload stages, playbacks and the field profile
against plain loops over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import duckdb
import pytest
from brute import classify_video, classify_watch, decode
from compare import assert_same, spark_rows
from conftest import data_dir

from tidetable.plans import field_profile, playbacks, video_history
from tidetable.schemas import TOPIC_RECORD, WATCH_ROW

CLOCK = datetime(2026, 12, 1)
CONTENT = ["title", "description", "duration_seconds", "size_bytes", "upload_status", "created_at", "updated_at"]
SCALES = ["odd", "sf0.01"]


def table(scale, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{data_dir(scale)}/{name}.parquet')")
    rows = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    for row in rows:
        for k, v in row.items():
            if isinstance(v, datetime) and v.tzinfo:
                row[k] = v.replace(tzinfo=None)
    return rows


def messages(scale, name):
    return {(r["topic"], r["partition"], r["offset"]): r for r in table(scale, name)}.values()


def versions_of(scale):
    """Per video, its versions in order: (valid_from, valid_to, ended_by, document)."""
    changes = defaultdict(list)
    for r in messages(scale, "video_messages"):
        action, _, video, document = classify_video(r["value"], CLOCK)
        if action != "skip":
            changes[video].append(((r["timestamp"], r["partition"], r["offset"]), action, document))
    open_ = {d["video_id"]: (d["indexed_at"], d) for d in table(scale, "video_documents")}
    out = defaultdict(list)
    for video in open_.keys() | changes.keys():
        now = open_.get(video)
        for position, action, document in sorted(changes[video], key=lambda c: c[0]):
            if now:
                out[video].append((now[0], position[0], action, now[1]))
            now = (position[0], document) if action == "upsert" else None
        if now:
            out[video].append((now[0], None, None, now[1]))
    return out


@pytest.fixture(scope="module", params=SCALES)
def library(request):
    return request.param, versions_of(request.param)


def test_versions(spark, library):
    scale, versions = library
    expected = Counter(
        (video, n, *[doc[c] for c in CONTENT], since, until)
        for video, found in versions.items() for n, (since, until, _, doc) in enumerate(found, 1)
    )
    found = video_history.video_versions(spark, data_dir(scale))
    assert_same(spark_rows(found, ["video_id", "version", *CONTENT, "valid_from", "valid_to"]), expected)


def test_enriched_events_show_their_own_time(spark, library):
    scale, versions = library
    expected = Counter()
    for r in messages(scale, "watch_messages"):
        outcome, row = classify_watch(r["value"], CLOCK)
        if outcome == "accepted":
            at = row["event_ts"]
            valid = [doc for since, until, _, doc in versions.get(row["video_id"], []) if since <= at and (until is None or until > at)]
            assert len(valid) <= 1
            shown = [valid[0][c] for c in ("title", "duration_seconds", "upload_status")] if valid else [None] * 3
            expected[(r["partition"], r["offset"], row["event_type"], row["video_id"], row["user_id"], at, bool(valid), *shown)] += 1
    assert_same(spark_rows(video_history.watch_enrich(spark, data_dir(scale))), expected)


def test_upload_stages(spark, library):
    scale, versions = library
    lengths = defaultdict(list)
    for found in versions.values():
        stays = []
        for since, until, ended_by, doc in found:
            if stays and stays[-1][2] == "upsert" and stays[-1][3] == doc["upload_status"]:
                since = stays.pop()[0]
            stays.append((since, until, ended_by, doc["upload_status"]))
        for n, (since, until, ended_by, status) in enumerate(stays):
            outcome = {"delete": "deleted", "upsert": "changed", None: "open"}[ended_by]
            following = stays[n + 1][3] if outcome == "changed" else None
            lengths[status, outcome, following].append(((until or CLOCK) - since).total_seconds())
    expected = {key: (len(found), median(found), max(found)) for key, found in lengths.items()}
    result = {tuple(r)[:3]: tuple(r)[3:] for r in video_history.video_upload_stages(spark, data_dir(scale)).collect()}
    assert result.keys() == expected.keys()
    for key, figures in expected.items():
        assert result[key] == pytest.approx(figures, abs=1e-5)


def played(rows):
    viewings = defaultdict(list)
    for r in rows:
        viewings[r["user_id"], r["session_id"], r["video_id"]].append(r)
    out = Counter()
    for key, events in viewings.items():
        starts = sorted({e["event_ts"] for e in events if e["event_type"] in ("watch.started", "WATCH_STARTED")})
        for start, end in zip(starts, [*starts[1:], datetime.max]):
            held = [e for e in events if start <= e["event_ts"] < end]
            done = any(e["event_type"] in ("watch.completed", "WATCH_COMPLETED") for e in held)
            out[(*key, start, max(e["event_ts"] for e in held), len(held), sum(e["bytes_read"] or 0 for e in held), done)] += 1
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_playbacks(spark, scale):
    assert_same(spark_rows(playbacks.video_playbacks(spark, data_dir(scale))), played(table(scale, "watch_history")))


def test_playbacks_reach_over_hours_and_ties(spark):
    def row(kind, day, hour, session=None):
        return dict(event_type=kind, video_id="v", user_id="u", session_id=session, bytes_read=1, event_ts=datetime(2026, 11, day, hour), ingested_at=None, event_day=None)

    rows = [row("x", 1, 1), row("watch.started", 1, 2), row("x", 1, 2), row("x", 3, 2), row("WATCH_STARTED", 5, 2), row("watch.completed", 5, 2), row("x", 9, 9), row("x", 9, 9, "")]
    found = playbacks.playbacks(spark.createDataFrame(rows, WATCH_ROW))
    assert_same(spark_rows(found), played(rows))
    assert found.count() == 2


def kind_of(value):
    if isinstance(value, bool):
        return "boolean"
    return {str: "string", dict: "object", list: "array", type(None): "null"}.get(type(value), "number")


def profile(rows):
    seen = defaultdict(list)

    def walk(topic, path, members, at):
        for key, value in members.items():
            seen[topic, (*path, key), kind_of(value)].append(at)
            if isinstance(value, dict):
                walk(topic, (*path, key), value, at)

    for r in rows:
        body = decode(r["value"])
        if body is not None:
            walk(r["topic"], (), body, r["timestamp"])
    return Counter({(*key, len(times), min(times), max(times)): 1 for key, times in seen.items()})


@pytest.mark.parametrize("scale", SCALES)
def test_field_profile(spark, scale):
    rows = [*messages(scale, "watch_messages"), *messages(scale, "video_messages")]
    assert_same(spark_rows(field_profile.topic_field_profile(spark, data_dir(scale))), profile(rows))


def test_field_profile_of_odd_bodies(spark):
    """Bodies that are broken or unusual on purpose."""
    bodies = ['{"a":{"b":{"c":{"":null}}},"a b":[{"x":1}],"n":1}', '{"a":1,"a":{"b":2,"b":"x"},"É":{}}', "[1]", '{"a":', "{}", '{"a.b":12345678901234567890123456789012345678901234,"$":true,"A":1.5}', None]
    rows = [dict(key=None, value=b and b.encode(), topic="t", partition=0, offset=n, timestamp=datetime(2026, 11, 1 + n)) for n, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows * 2, TOPIC_RECORD)
    assert_same(spark_rows(field_profile.field_profile(frame)), profile(rows))
    assert field_profile.field_profile(frame.limit(0)).count() == 0
