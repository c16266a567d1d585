"""Hard negatives against a full sort of all rows for each anchor."""

from __future__ import annotations

import random

import pytest

from tidetable.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, label int, v array<bigint>, Rank int, slot string"


def expected(rows):
    rows = [r for r in rows if None not in r]
    out = []
    for anchor, label, v in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), other, of) for other, of, w in rows if other != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            band = [(s, i) for s, i, of in scored if of != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out += [(anchor, positive_id, n, i, -positive, -s) for n, (s, i) in enumerate(band[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(1_000, 40_000), (20, 70)])
def test_negatives_are_those_of_a_full_sort(spark, monkeypatch, sizes):
    monkeypatch.setattr(mining, "ANCHORS", sizes[0])
    monkeypatch.setattr(mining, "CANDIDATES", sizes[1])
    draw = random.Random(3)
    centres = [[draw.randint(-9, 9) for _ in range(6)] for _ in range(4)]
    rows = [(i, draw.choice([i % 4] * 5 + [None, 0]), [c + draw.randint(-4, 4) for c in centres[i % 4]]) for i in range(400)]
    rows += [(400 + i, 1, [3] * 6) for i in range(30)] + [(500, 2, [0] * 6), (505, 2, None), (None, 1, [1] * 6), (510, 9, [5] * 6)]
    frame = spark.createDataFrame([(*r, 0, "own") for r in rows] + [(510, 9, [5] * 6, 0, "copy"), (511, 2, [1], 0, "short")], SCHEMA)
    found = mining.hard_negatives(frame, "vec_id % 5 = 0")
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_no_vectors(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").count() == 0
