"""What each pipeline stage keeps, against plain Python. All texts and labels
are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tidetable.llm import byte_bpe, language_mix, quality, simhash, source_mix

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, Copies int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(words))


def table(spark, rows):
    """Documents from (doc_id, text, source), with columns that clash."""
    return spark.createDataFrame([(i, t, None, s, None, "own", 7) for i, t, s in rows], SCHEMA)


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, cut what is above twice a source's size, share the
    rest among the others, until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, unsettled, target = 1.5 * sum(sizes.values()), set(names), {}
    while unsettled:
        unit = left / sum(weight[s] for s in unsettled)
        above = {s for s in unsettled if unit * weight[s] > 2 * sizes[s]}
        if not above:
            return target | {s: unit * weight[s] for s in unsettled}
        target |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        unsettled -= above
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100},
    {"b": 5, "a": 1000, None: 40, "Z": 300, "é": 70, "": 9},
    {"only": 12},
    {"a": 0, "b": 50, None: 1},
])
def test_targets_are_shared_by_weight(spark, sizes):
    frame = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(frame).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mixing_takes_each_source_to_its_target(spark):
    draw = random.Random(4)
    rows = [(i, prose(i, draw.randint(5, 60)), draw.choice(["a", "a", "a", "b", None])) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "wordless")]
    sizes, taken = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    kept = source_mix.source_mix_stage(spark, table(spark, rows), "").collect()
    given = {(i, text, source) for i, text, source in rows}
    times = Counter((r["doc_id"], r["text"], r["source"]) for r in kept)
    assert times.keys() <= given and max(times.values()) <= 2
    for (_, text, source), n in times.items():
        taken[source] += n * len((text or "").split())
    for source, target in plain_targets(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.02)


def test_quality_rejects_bad_documents_only(spark, tmp_path):
    good = [(i, prose(i, 60), None) for i in range(300)]
    bad = [(300 + i, prose(900 + i, 60).upper().replace(" ", "!! "), None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id bigint, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    without_id = (None, prose(5000, 60), None)
    kept = quality.quality_stage(spark, table(spark, [*good, *bad, good[0], without_id]), str(tmp_path)).collect()
    found = Counter((r["doc_id"], r["text"]) for r in kept)
    assert found[good[0][:2]] == 2 and found[without_id[:2]] == 1
    assert sum(g[:2] in found for g in good) >= 297 and sum(b[:2] in found for b in bad) <= 3


def test_one_near_duplicate_of_each_group_stays(spark):
    rows = [(i, prose(i % 30, 200) + " end" * (i % 2), None) for i in range(90)] + [(90, None, None), (91, "", None)]
    frame = table(spark, rows)
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(frame).collect()}
    kept = [r["doc_id"] for r in simhash.near_duplicate_stage(spark, frame, "").collect()]
    assert sorted(kept) == sorted(set(groups.values())) and len(kept) == 31


def test_encoding_keeps_every_row(spark):
    rows = [(1, "Some words, été", None), (1, "Some words, été", None), (2, None, None), (None, "more\nlines", None)]
    found = byte_bpe.encode_stage(spark, table(spark, rows), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((i, t) for i, t, _ in rows)
    decoded = {r["text"]: r["token_ids"] for r in found}
    assert not decoded[None] and len(decoded["more\nlines"]) >= 2


def test_shares_follow_the_likelihood_of_every_trigram():
    """Shares from counted trigrams against one term for each occurrence."""
    draw = np.random.default_rng(5)
    likelihoods = draw.gamma(0.5, 2, (3, language_mix.FEATURES)).astype(np.float32) + 0.01
    profiles = language_mix.Profiles(["x", "y", "z"], likelihoods)
    text = prose(1, 3000)
    found = dict(profiles.mixture(text))
    each = likelihoods[[profiles.languages.index(x) for x in found]][:, language_mix.trigrams(text)]
    shares = np.full(len(found), 1 / len(found))
    for _ in range(200):
        parts = shares[:, None] * each
        shares = (parts / parts.sum(axis=0)).mean(axis=1)
    assert list(found.values()) == pytest.approx(shares.tolist(), abs=0.02)
