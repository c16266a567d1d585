"""Bucketed per-key ordering helpers against a plain sort, on random rows
that straddle bucket edges and include a dominant key and exact ties."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tidetable.operators.ordered import gap_sessions, previous_value
from tidetable.plans.history_jobs import sessionize

T0 = datetime(2026, 11, 1)
GAP = 30 * 60 * 1_000_000


def _events(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 40)}"
        step = rnd.choice([0, 60, 1799, 1800, 1801, 3600, 7200, 40000])
        ts = T0 + timedelta(seconds=rnd.randint(0, 6 * 86400) + step)
        rows.append((user, ts, rnd.choice([None, 0, 5, 100]), i))
    rows.append(("tie", T0, 1, n))
    rows.append(("tie", T0 + timedelta(minutes=30), 1, n + 1))
    rows.append(("tie", T0 + timedelta(minutes=60, microseconds=1), 1, n + 2))
    return rows


def _plain_sessions(rows):
    by_user = {}
    for user, ts, b, _ in rows:
        by_user.setdefault(user, []).append((ts, b))
    out = set()
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        start = end = None
        n = total = 0
        for ts, b in evs:
            if start is not None and (ts - end).total_seconds() * 1e6 > GAP:
                out.add((user, start, end, n, total))
                start = None
            if start is None:
                start, n, total = ts, 0, 0
            end = ts
            n += 1
            total += b or 0
        out.add((user, start, end, n, total))
    return out


def test_sessions_match_plain_sort(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp, bytes_read long, i long")
    got = {tuple(r) for r in sessionize(df).select("user_id", "session_start", "session_end", "events", "bytes").collect()}
    assert got == _plain_sessions(rows)


def test_interval_fragments_merge(spark):
    frags = [("u", T0, T0 + timedelta(hours=2)), ("u", T0 + timedelta(minutes=10), T0 + timedelta(minutes=20)),
             ("u", T0 + timedelta(hours=2, minutes=30), T0 + timedelta(hours=3)),
             ("u", T0 + timedelta(hours=3, minutes=31), T0 + timedelta(hours=4))]
    df = spark.createDataFrame(frags, "user_id string, s timestamp, e timestamp")
    starts = {r["session_start"] for r in gap_sessions(df, "user_id", "s", "e", GAP).collect()}
    assert starts == {T0, T0 + timedelta(hours=3, minutes=31)}


def test_previous_value_matches_plain_sort(spark):
    rows = _events(2000, seed=2)
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp, bytes_read long, i long")
    got = {r["i"]: r["prev"] for r in previous_value(df, "user_id", "event_ts", ["event_ts", "i"], "i", "prev").collect()}
    by_user = {}
    for user, ts, _, i in rows:
        by_user.setdefault(user, []).append((ts, i))
    expected = {}
    for evs in by_user.values():
        evs.sort()
        prev = None
        for _, i in evs:
            expected[i] = prev
            prev = i
    assert got == expected
