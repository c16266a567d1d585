"""Groups of similar documents against a comparison of all pairs. All texts
are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidetable.llm import ngram_join

SCHEMA = "doc_id bigint, text string, N int, id string, signature int"


def ngrams(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def components(rows):
    """Smallest id that links lead to, by comparing every two rows."""
    sets = [ngrams(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and alike(sets[i], sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted((rows[i][0] or -1, len(sets[i]), names[group[i]] or -1) for i in range(len(rows)))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)

    def prose(count):
        return ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(count)]

    def edited(words, share):
        return [draw.choice(["new", "other", "x"]) if draw.random() < share else w for w in words]

    base, shared = prose(120), prose(60)
    texts = [" ".join(edited(base, draw.choice([0, 0.01, 0.02, 0.03, 0.05]))) for _ in range(120)]
    texts += [" ".join(shared + prose(draw.randint(0, 40))) for _ in range(60)]
    texts += [" ".join(prose(draw.randint(1, 60))) for _ in range(60)]
    long, border = prose(2500), prose(330)
    texts += [" ".join(edited(long, share)) for share in (0, 0.01, 0.03, 0.06)] + [" ".join(border), " ".join(border[:290])]
    texts += ["a b c", "A  B\nC", "a b", "a", "a", "", None, " \t", "one two three four five", "one two three four five six", "Été a b c d", "été a b c d"]
    texts += ["spam " * 5000, "spam " * 6000, " ".join(prose(4000))]
    return [*enumerate(texts, 1), (None, texts[0]), (None, "alone here"), (3, texts[2])]


def test_groups_are_those_of_all_pairs(spark, rows):
    frame = spark.createDataFrame([(*r, 1, "own", 2) for r in rows], SCHEMA).repartition(3)
    found = ngram_join.similar_documents(frame).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"] or -1) for r in found) == components(rows)


@pytest.mark.parametrize("frequent_from", [0, 1, 2, 5, 100])
def test_similar_sets_share_a_signature(rows, frequent_from):
    sets = [ngram_join.shingles(text or "") for _, text in rows[:250]]
    held = np.zeros(ngram_join.COUNTERS, np.int64)
    for found in sets:
        np.add.at(held, ngram_join._counter(found), 1)
    signed = [dict(zip(*(part.tolist() for part in ngram_join.signatures(s, held, frequent_from)))) if len(s) else {} for s in sets]
    plain = [set(s.tolist()) for s in sets]
    for i in range(len(sets)):
        for j in range(i):
            if alike(plain[i], plain[j]):
                reach = max(min(signed[i][s], signed[j][s]) for s in signed[i].keys() & signed[j].keys())
                assert reach >= len(plain[i] & plain[j])


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
