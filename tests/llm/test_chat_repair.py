"""Conversation repair against a plain search over whole strings of edits.
All chat turns are made up, and many are broken on purpose."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidetable.llm.chat_repair import repair_conversations

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id bigint, turn bigint, role string, text string, Audit string, cost int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def best_edits(messages):
    """(cost, edits) of the cheapest repair: every suffix is solved for every
    last role, comparing cost and then the edits as text."""

    def insert(costs):
        for _ in range(4):
            costs = {
                q: min([c] + [(costs[r][0] + 3, "I" + costs[r][1]) for r in FOLLOWS[q] if r != "s"]) for q, c in costs.items()
            }
        return costs

    never = (10**9, "")
    after = insert({"": (0, ""), "s": never, "u": never, "a": (0, "")})
    for initial, fault in reversed(messages):
        here = {}
        for q in after:
            options = [(after[q][0] + 4, "D" + after[q][1])]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [(after[r][0] + extra, "K" + after[r][1]) for r in FOLLOWS[q] if r == initial]
                options += [(after[r][0] + 3 + extra, "R" + after[r][1]) for r in FOLLOWS[q] if r != "s"]
            here[q] = min(options)
        after = insert(here)
    return after[""]


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {r[0] for r in rows} - {None}
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.strip(WHITE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = best_edits(list(zip(initials, faults)))
    out, left, last = [], iter(rows), ""
    for edit in audit:
        turn, role, text = next(left) if edit != "I" else (None, "", "")
        if edit in "RI":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            out.append((turn, role, text))
            last = role[0]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), out


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(5)
    texts = ["Hello.", "Yes!", "No", "", " \n", "Why?", "Because. ", None, "Well ", "x" * 50 + ".", "x" * 50 + "!"]
    rows = []
    for conv in [*range(120), None]:
        for turn in range(draw.choice([1, 2, 3, 4, 5, 8, 13])):
            role = draw.choice([("user", "assistant")[turn % 2]] * 8 + ["system", "assistant", "user", "tool", None, ""])
            row = (conv, draw.choice([turn] * 9 + [None, turn + 2]), role, draw.choice(texts))
            rows += [row] * draw.choice([1] * 9 + [2, 3])
    rows += [(500, i, ("user", "assistant")[i % 2], f"Turn {i}" + "." * (i % 50 > 0)) for i in range(801)]
    return rows


def test_repairs_are_the_cheapest(spark, chats):
    by_conv = defaultdict(list)
    for conv, turn, role, text in chats:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    frame = spark.createDataFrame([(*r, "own", 1) for r in chats], SCHEMA)
    reports, messages = repair_conversations(frame)
    found = defaultdict(list)
    for r in messages.orderBy("conv_id", "at").collect():
        assert r["at"] == len(found[r["conv_id"]])
        found[r["conv_id"]].append((r["turn"], r["role"], r["text"]))
    reports = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert reports.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        report, repaired = expected(rows)
        assert reports[conv] == report
        assert found[conv] == repaired


def test_sound_conversations_stay(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    reports, messages = repair_conversations(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    assert [tuple(r) for r in reports.collect()] == [(1, 0, 0, 0, 0, 0, 0, "KKK")]
    assert [(r["turn"], r["role"], r["text"]) for r in messages.collect()] == [r[1:] for r in rows]


def test_no_messages(spark):
    reports, messages = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == messages.count() == 0
