"""Each operation against a brute-force version, on small odd tables. All
texts, messages and labels are made up."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest

from tidetable.llm import byte_bpe, fingerprints, language_mix, line_dedup, passage_dedup, quality, quotes, simhash, source_mix, top_k

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, Fingerprint string, n_lines int, `Size` int"


def prose(seed: int, words: int) -> str:
    """Invented words of varying length, a line break now and then."""
    draw = random.Random(seed)
    made = ("".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(words))
    return "".join(w + draw.choice("      \n") for w in made).strip()


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages and lines, and odd texts."""
    base, passage = prose(1, 300), prose(2, 70).replace("\n", " ")
    found = {i: prose(100 + i, 80 + 10 * i) for i in range(20)}
    found |= {20 + i: base for i in range(5)} | {30 + i: base + f" tail{i}" for i in range(5)}
    found |= {40 + i: f"{prose(200 + i, 20)} {passage} {prose(300 + i, 20)}" for i in range(6)}
    found |= {50 + i: f"{prose(400 + i, 12)}\n  Shared LINE of many \n\n{prose(500 + i, 12)}" for i in range(12)}
    odd = [None, "", " \n\t ", "a", "é", "日本語 テキスト", "\U0001f600 \U0001f600", "x " * 3000, "spam " * 400, "a\x1cb c d", "\n\n\n", "1234 5678"]
    return found | {70 + i: t for i, t in enumerate(odd)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with columns whose names operators use as well."""
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", None, "own", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words(text):
    return (text or "").encode().split()


def test_bpe_agrees_with_tiktoken_and_decodes(docs, nothing, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode_documents(docs).withColumn("back", byte_bpe.decode_column("token_ids", path))
    found = by_id(coded)
    for i, text in texts.items():
        assert found[i]["token_ids"] == own.encode_ordinary(text or "")
        assert bytes(found[i]["back"]).decode() == (text or "")
    assert byte_bpe.encode_documents(nothing).count() == 0


def test_near_duplicates_link_within_four_bits(docs, nothing, texts):
    found = by_id(simhash.near_duplicates(docs.unionByName(docs.limit(3))))
    codes = {i: np.uint64(r["code"] & (2**64 - 1)) for i, r in found.items()}
    smallest = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            smallest[i] = min(smallest[j] for j in codes if np.bitwise_count(codes[i] ^ codes[j]) <= 4)
    assert {i: r["component_id"] for i, r in found.items()} == smallest
    assert found[24]["component_id"] == 20 and found[70]["code"] == found[72]["code"] == 0
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("spread", [3, 12, 40])
def test_large_index_nodes_connect_like_all_pairs(spread):
    from tidetable.llm.hamming_index import connect_node, gray_rank

    draw = np.random.default_rng(spread)
    flips = np.uint64(1) << draw.integers(0, spread, (3000, 3)).astype(np.uint64)
    codes = np.unique(draw.integers(0, 2**63, 5).astype(np.uint64)[draw.integers(0, 5, 3000)] ^ np.bitwise_or.reduce(flips, axis=1))
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    expected = np.arange(len(codes))
    while True:
        near = [expected[np.bitwise_count(codes ^ c) <= 2].min() for c in codes]
        if np.array_equal(near, expected):
            break
        expected = np.array(near)
    assert np.array_equal(connect_node(codes, 2), expected)


def test_common_lines_go(docs, nothing, texts):
    def key(line):
        return line.strip(WHITE).encode().lower()

    held = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    found = by_id(line_dedup.drop_common_lines(docs))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[key(x)] < 10]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert found[i]["Fingerprint"] == "own"
    assert found[50]["n_dropped"] == 1
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_repeated_passages_go(docs, nothing, texts):
    first: dict = {}
    for i in sorted(texts):
        for k in range(len(words(texts[i])) - 49):
            first.setdefault(tuple(words(texts[i])[k : k + 50]), i)
    found = by_id(passage_dedup.drop_repeated_passages(docs))
    for i, text in texts.items():
        stays = [True] * len(words(text))
        for k in range(len(stays) - 49):
            if first[tuple(words(text)[k : k + 50])] < i:
                stays[k : k + 50] = [False] * 50
        kept = b" ".join(w for w, s in zip(words(text), stays) if s).decode()
        assert (found[i]["text"], found[i]["n_removed"]) == (kept, stays.count(False)), i
    assert found[41]["n_removed"] == 70
    assert passage_dedup.drop_repeated_passages(nothing).count() == 0


def test_passages_with_many_surroundings_share_no_shard(docs, monkeypatch):
    expected = sorted(map(str, passage_dedup.drop_repeated_passages(docs).collect()))
    search = passage_dedup._search_shard

    def few_of_a_hash(rows, window):
        assert max(Counter(rows["key"].to_pylist()).values()) <= 2
        return search(rows, window)

    monkeypatch.setattr(passage_dedup, "SHARD_PIECES", 8)
    monkeypatch.setattr(passage_dedup, "_search_shard", few_of_a_hash)
    assert sorted(map(str, passage_dedup.drop_repeated_passages(docs).collect())) == expected


def test_sources_come_near_their_targets(docs, nothing, texts):
    sizes = source_mix.word_counts(docs)
    mixed = [source_mix.mix_sources(sizes, source_mix.source_targets(sizes)).collect() for _ in range(2)]
    assert sorted(map(str, mixed[0])) == sorted(map(str, mixed[1]))
    assert len(mixed[0]) == len(texts) and all(0 <= r["copies"] <= 2 for r in mixed[0])
    total, taken, target = 0, Counter(), {}
    for r in mixed[0]:
        assert r["size"] == len(words(texts[r["doc_id"]]))
        total += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) < 0.05 * t for s, t in target.items())
    sizes = source_mix.word_counts(nothing)
    assert source_mix.mix_sources(sizes, source_mix.source_targets(sizes)).count() == 0


def test_flight_keeps_both_totals():
    sizes, chances = [int(x) for x in np.random.default_rng(0).integers(1, 500, 300)], [0.3] * 300
    settled = source_mix.balance(sizes, chances, random.Random(1))
    assert sum(0 < c < 1 for c in settled) <= 2
    assert sum(settled) == pytest.approx(90) and np.dot(sizes, settled) == pytest.approx(0.3 * sum(sizes))


def test_quality_learns_held_out_labels(spark, docs, nothing):
    good = [(i, prose(i, 40)) for i in range(300)]
    bad = [(300 + i, prose(900 + i, 40).upper().replace(" ", "!! ")) for i in range(300)]
    table = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    labels = table.selectExpr("doc_id", "cast(doc_id < 300 as int) as quality")
    model = quality.train(table, labels)
    held = table.where(quality.held_out()).withColumn("score", quality.score_column(table["text"], model)).collect()
    assert len(held) > 80 and np.mean([(r["score"] >= 0.7) == (r["doc_id"] < 300) for r in held]) > 0.97
    index, value = quality.features("some Words, and 12 more words")
    pairs = sum(model.factors[a] @ model.factors[b] * x * y for k, (a, x) in enumerate(zip(index, value)) for b, y in list(zip(index, value))[:k])
    assert model.margin(index, value) == pytest.approx(model.bias + model.weights[index] @ value + pairs, abs=1e-4)
    empty = quality.train(nothing, labels.limit(0))
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.score_column(docs["text"], empty)).collect())


def test_languages_and_their_shares(spark, docs, nothing):
    letters = {"aa": "abcdefg", "bb": "nopqrst", "cc": "uvwxyzé"}
    draw = np.random.default_rng(3)

    def text(lang, n):
        return " ".join("".join(draw.choice(list(letters[lang]), 5)) for _ in range(n))

    rows = [(i, text(lang := ["aa", "bb", "cc"][i % 3], 60), lang) for i in range(90)]
    profiles = language_mix.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert [x for x, _ in profiles.mixture(text("bb", 30))] == ["bb"]
    mixed = dict(profiles.mixture(text("aa", 60) + " " + text("cc", 30)))
    assert set(mixed) == {"aa", "cc"} and mixed["aa"] == pytest.approx(2 / 3, abs=0.08)
    found = by_id(docs.select("doc_id", language_mix.languages_column(docs["text"], profiles).alias("found")))
    assert found[70]["found"] == found[81]["found"] == []
    assert language_mix.learn(nothing).mixture("text") == []


def test_fingerprints_follow_edits(docs, texts):
    found = by_id(docs.select("doc_id", fingerprints.fingerprint_column(docs["text"]).alias("code")))
    assert found[20]["code"] == found[24]["code"] and found[70]["code"] == found[71]["code"]
    text = texts[15]
    edited = text[:200] + "something else entirely" + text[230:]
    assert fingerprints.likeness(found[15]["code"], fingerprints.fingerprint(edited)) > 0.85
    assert fingerprints.likeness(found[15]["code"], found[14]["code"]) < 0.15
    assert fingerprints._in_common(list("abcbdab"), list("bdcaba")) == 4


def test_nearest_vectors_are_exact(spark):
    draw = np.random.default_rng(5)
    v = np.r_[draw.normal(size=(300, 8)), np.ones((60, 8)), np.zeros((3, 8))]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, []), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole = np.floor(64 * v.astype(np.float32).astype(float)).astype(int)
    vectors = table.select("vec_id", top_k.integer_vector(table["embedding"]).alias("v"))
    found = top_k.nearest(vectors, table["vec_id"] % 20 == 0, k=7).collect()
    expected = set()
    for q in range(0, len(v), 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:7]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert top_k.nearest(vectors.limit(0), table["vec_id"] % 20 == 0).count() == 0


@pytest.mark.parametrize("every", [20, 1000])
def test_repeated_vectors_count_once(spark, every):
    draw = np.random.default_rng(6)
    v = draw.integers(-50, 50, (200, 6))
    v[0] = 90
    rows = [*enumerate(v.tolist()), *[(0, v[0].tolist())] * 12, *[(7, v[7].tolist())] * 3, (20, v[5].tolist()), (9, v[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>")
    found = top_k.nearest(table, table["vec_id"] % every == 0, k=7).collect()
    expected = set()
    for q in range(0, len(v), every):
        scores: dict = {}
        for a in (x for i, x in rows if i == q):
            for i, b in rows:
                if i != q:
                    scores[i] = max(scores.get(i, -np.inf), int(np.dot(a, b)))
        best = sorted((-s, i) for i, s in scores.items())[:7]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_quotations_make_conversations(spark):
    mail = [
        (1, "Shall we meet?\nOn Monday?"), (2, "Shall we meet?\nOn Monday?"), (3, "Fine.\n\n> shall we  meet?\n> On Monday?"),
        (4, "> Fine.\n>> Shall we meet? On\n> > Monday?\nSee you."), (5, "About the second part:\n\n> See you.\n"), (6, "> never said\nHm."),
        (7, None), (None, "> Fine."), (5, "About the second part:\n\n> See you.\n"),
    ]
    found = quotes.conversations(spark.createDataFrame(mail, "message_id bigint, text string")).collect()
    assert len(found) == len(mail)
    got = {r["message_id"]: (r["conversation_id"], r["depth"], r["parent_id"], r["text"]) for r in found}
    assert got[3] == (2, 1, 2, "Fine.") and got[4] == (2, 2, 3, "See you.") and got[5][:3] == (2, 3, 4)
    assert got[1][:3] == (1, 0, None) and got[6] == (6, 0, None, "Hm.") and got[7] == (7, 0, None, "") and got[None][0] is None


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, nothing, tmp_path):
    import corpus_pipeline

    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, nothing):
        table.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        out = corpus_pipeline.run(spark, str(tmp_path))
        assert (out.count() > 0) == (table is docs)
        assert {"doc_id", "text", "lang", "source", "n_chars", "token_ids"} <= set(out.columns)


def test_rows_with_one_id_are_judged_by_their_own_texts(spark):
    """Only copies go, also where an id is repeated with another text."""
    rows = [(3, prose(1, 80)), (5, prose(1, 80)), (5, prose(2, 80)), (7, prose(3, 80)), (7, prose(3, 80)), (None, prose(1, 80))]
    frame = spark.createDataFrame([(i, t, None, None, None, "own", 1, 2) for i, t in rows], SCHEMA)
    kept = simhash.near_duplicate_stage(spark, frame, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([rows[0], rows[2], rows[3], rows[5]])
