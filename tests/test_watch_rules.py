"""Watch validation: literal cases for each rule, and every record of the
test tables against the plain-Python statement of the rules."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from brute import classify_watch as brute_watch
from conftest import data_dir
from pyspark.sql import functions as F

from tidetable.operators.watch import classify_watch
from tidetable.plans import watch_jobs
from tidetable.plans.ingest import validated_records
from tidetable.schemas import TOPIC_RECORD

CLOCK = datetime(2026, 12, 1)
BASE = {
    "version": "1.0",
    "type": "watch.started",
    "timestamp": "2025-01-15T10:30:00+00:00",
    "payload": {"video_id": "v1", "user_id": "u1", "session_id": "s1", "bytes_read": 0},
}


def body(**changes) -> bytes:
    """The base event with top-level or payload keys replaced; a value of
    ``...`` removes the key."""
    msg = json.loads(json.dumps(BASE))
    for key, value in changes.items():
        target = msg["payload"] if key in BASE["payload"] else msg
        if value is ...:
            target.pop(key, None)
        else:
            target[key] = value
    return json.dumps(msg).encode()


# (body, expected outcome, expected row fields or None)
CASES = [
    (body(), "accepted", {"event_ts": datetime(2025, 1, 15, 10, 30), "session_id": "s1"}),
    (body(type="watch.completed", bytes_read=1048576), "accepted", {"bytes_read": 1048576}),
    (body(type="WATCH_STARTED"), "accepted", {"event_type": "WATCH_STARTED"}),
    (body(version="2.0"), "unsupported_version", None),
    (body(version="0.9"), "unsupported_version", None),
    (body(version="1.1"), "unsupported_version", None),
    (body(version=...), "unsupported_version", None),
    (body(version=1.0), "unsupported_version", None),
    (body(version=" 1.0"), "unsupported_version", None),
    (body(video_id=""), "missing_key", None),
    (body(user_id=""), "missing_key", None),
    (body(user_id=0), "missing_key", None),
    (body(user_id=False), "missing_key", None),
    (body(user_id=[]), "missing_key", None),
    (body(user_id={}), "missing_key", None),
    (body(user_id=None), "missing_key", None),
    (body(user_id=0.0), "missing_key", None),
    (body(user_id=True), "bad_type", None),
    (body(user_id=1.5), "bad_type", None),
    (body(user_id={"a": None}), "bad_type", None),
    (body(video_id=[0]), "bad_type", None),
    (body(user_id="0"), "accepted", {"user_id": "0"}),
    (body(user_id=" "), "accepted", {"user_id": " "}),
    (body(user_id=7), "bad_type", None),
    (b"not-json", "malformed", None),
    (b"[1]", "malformed", None),
    (b"null", "malformed", None),
    (None, "malformed", None),
    (b"\xff\xfe{}", "malformed", None),
    (b'{"version": "1.0"} trailing', "malformed", None),
    (b"{'version': '1.0'}", "malformed", None),
    (body(payload=None), "bad_payload", None),
    (body(payload=["v1"]), "bad_payload", None),
    (body(payload="v1"), "bad_payload", None),
    (body(payload=...), "missing_key", None),
    (body(payload={}), "missing_key", None),
    (b"{}", "unsupported_version", None),
    (body(session_id=..., bytes_read=...), "accepted", {"session_id": "", "bytes_read": 0}),
    (body(session_id=None, bytes_read=None), "accepted", {"session_id": None, "bytes_read": None}),
    (body(type=...), "accepted", {"event_type": ""}),
    (body(type=None), "accepted", {"event_type": None}),
    (body(timestamp=...), "accepted", {"event_ts": CLOCK, "from_clock": True}),
    (body(timestamp=None), "bad_timestamp", None),
    (body(timestamp=""), "bad_timestamp", None),
    (body(timestamp="2025"), "bad_timestamp", None),
    (body(timestamp=1736937000), "bad_timestamp", None),
    (body(timestamp="2025-01-15T23:30:00-05:00"), "accepted",
     {"event_ts": datetime(2025, 1, 16, 4, 30), "event_day": datetime(2025, 1, 16).date()}),
    (body(timestamp="20250115T103000Z"), "accepted", {"event_ts": datetime(2025, 1, 15, 10, 30)}),
    (body(timestamp="2025-01-15 10:30:00"), "accepted", {"event_ts": datetime(2025, 1, 15, 10, 30)}),
    (body(bytes_read="lots"), "bad_type", None),
    (body(bytes_read="12"), "bad_type", None),
    (body(bytes_read=1.5), "bad_type", None),
    (body(bytes_read=-1), "accepted", {"bytes_read": -1}),
    (body(bytes_read=2**63), "bad_type", None),
    (body(session_id=5), "bad_type", None),
    (b'{"version":"1.0","version":"2.0","payload":{"video_id":"v","user_id":"u"}}', "unsupported_version", None),
    (b'{"version":"2.0","version":"1.0","payload":{"video_id":"v","user_id":"u"}}', "accepted", {"video_id": "v"}),
    ('{"version":"1.0","payload":{"video_id":"v\\u00e9\U0001F600","user_id":"u"}}'.encode(), "accepted",
     {"video_id": "vé\U0001F600"}),
]


def _frame(spark, bodies):
    rows = [(None, b, "watch-events", 0, i, CLOCK) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_literal_cases(spark):
    out = classify_watch(_frame(spark, [c[0] for c in CASES]), CLOCK).orderBy("offset").collect()
    for (raw, outcome, fields), row in zip(CASES, out):
        assert row["outcome"] == outcome, (raw, row["outcome"])
        for key, value in (fields or {}).items():
            assert row[key] == value, (raw, key, row[key])
        if outcome != "accepted":
            assert row["video_id"] is None and row["event_ts"] is None


def test_java_compiles_the_decode(spark, capsys):
    """Java only interprets methods beyond 8,000 bytes, which is many times
    slower for code that runs for every record."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        validated_records(_frame(spark, [body()]), F.lit(CLOCK)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_same_record_twice_counts_once_and_equal_bodies_stay(spark):
    b = body()
    rows = [(None, b, "watch-events", 0, 1, CLOCK), (None, b, "watch-events", 0, 1, CLOCK),
            (None, b, "watch-events", 0, 2, CLOCK)]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    out = validated_records(df, F.lit(CLOCK)).collect()
    assert sorted(r["offset"] for r in out) == [1, 2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_plain_rules(spark, scale):
    path = f"{data_dir(scale)}/watch_messages.parquet"
    got = {
        (r["partition"], r["offset"]): r
        for r in validated_records(spark.read.schema(TOPIC_RECORD).parquet(path), F.lit(CLOCK)).collect()
    }
    records = pq.read_table(path).to_pylist()
    assert len(got) == len({(r["partition"], r["offset"]) for r in records})
    for rec in records:
        outcome, row = brute_watch(rec["value"], CLOCK)
        mine = got[(rec["partition"], rec["offset"])]
        assert mine["outcome"] == outcome, rec["value"]
        if row:
            for key in ["event_type", "video_id", "user_id", "session_id", "bytes_read", "event_ts", "event_day", "from_clock"]:
                assert mine[key] == row[key], (key, rec["value"])


def test_client_platforms_match_plain_rules(spark):
    from collections import defaultdict

    from tidetable.plans.watch_jobs import watch_client_platforms

    d = data_dir("sf0.01")
    got = {
        (r["client_platform"], r["client_app"]): (r["events"], r["bytes"], r["users"])
        for r in watch_client_platforms(spark, d).collect()
    }
    seen, agg = set(), defaultdict(lambda: [0, 0, set()])
    for rec in pq.read_table(f"{d}/watch_messages.parquet").to_pylist():
        if (rec["partition"], rec["offset"]) in seen:
            continue
        seen.add((rec["partition"], rec["offset"]))
        outcome, row = brute_watch(rec["value"], CLOCK)
        if outcome != "accepted":
            continue
        client = json.loads(rec["value"])["payload"].get("client")
        key = (client.get("platform"), client.get("app")) if isinstance(client, dict) else (None, None)
        agg[key][0] += 1
        agg[key][1] += row["bytes_read"] or 0
        agg[key][2].add(row["user_id"])
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in agg.items()}


def test_client_platform_bytes_beyond_64_bits(spark, tmp_path):
    """Made-up records whose bytes add up to more than a 64-bit integer holds."""
    most = 2**63 - 1
    body = json.dumps({"version": "1.0", "payload": {"video_id": "v", "user_id": "u", "bytes_read": most}}).encode()
    rows = [(None, bytearray(body), "watch-events", 0, offset, datetime(2026, 11, 1)) for offset in range(3)]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(str(tmp_path / "watch_messages.parquet"))
    assert [tuple(r) for r in watch_jobs.watch_client_platforms(spark, str(tmp_path)).collect()] == [(None, None, 3, 3 * most, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_envelope_decode_matches_plain_rules(spark, scale):
    from brute import decode

    from tidetable.plans.watch_jobs import envelope_decode

    d = data_dir(scale)
    expected = {}
    for table in ("watch_messages", "video_messages"):
        for rec in pq.read_table(f"{d}/{table}.parquet").to_pylist():
            obj = decode(rec["value"])
            if obj is None:
                row = (False, None, None, None)
            else:
                def text(key):
                    if key not in obj:
                        return ""
                    return obj[key] if isinstance(obj[key], str) else None

                p = obj.get("payload", ...)
                kind = ("absent" if p is ... else "null" if p is None else "object" if isinstance(p, dict) else "other")
                row = (True, text("version"), text("type"), kind)
            expected[(rec["topic"], rec["partition"], rec["offset"])] = row
    got = {
        (r["topic"], r["partition"], r["offset"]): (r["decoded"], r["version"], r["event_type"], r["payload_kind"])
        for r in envelope_decode(spark, d).collect()
    }
    assert got == expected


def test_accepted_plus_rejected_is_every_distinct_record(spark):
    from tidetable.plans.watch_jobs import watch_ingest_audit

    d = data_dir("odd")
    audit = watch_ingest_audit(spark, d).collect()
    records = pq.read_table(f"{d}/watch_messages.parquet").to_pylist()
    distinct = {(r["partition"], r["offset"]) for r in records}
    assert sum(r["records"] for r in audit) == len(distinct)
    assert all(r["accepted"] + r["rejected"] == r["records"] for r in audit)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_arrivals_match_plain_rules(spark, scale):
    tables = data_dir(scale)
    records = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{tables}/watch_messages.parquet").to_pylist()}
    lags = {}
    for r in records.values():
        outcome, row = brute_watch(r["value"], CLOCK)
        if outcome == "accepted" and not row["from_clock"]:
            lags.setdefault(row["event_day"], []).append(r["timestamp"].replace(tzinfo=None) - row["event_ts"])
    expected = {
        day: (len(x), sum(lag > timedelta(hours=1) for lag in x), sum(lag > timedelta(days=1) for lag in x), max(x) // timedelta(seconds=1))
        for day, x in lags.items()
    }
    assert {r[0]: tuple(r[1:]) for r in watch_jobs.watch_late_arrivals(spark, tables).collect()} == expected


def test_variants_are_read_before_timestamps(spark):
    """Each variant carries the keys of its whole body, so none is copied
    into the later steps."""
    records = spark.createDataFrame([(None, body(), "watch-events", 0, 1, CLOCK)], TOPIC_RECORD)
    plan = classify_watch(records, CLOCK)._jdf.queryExecution().optimizedPlan().toString()
    later, _ = plan.split(" AS _parsed_ts#")
    assert "_env#" not in later and "_json#" not in later
