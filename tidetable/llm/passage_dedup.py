"""Removal of passages that an earlier document holds already.

A passage is repeated if a window of 50 words also starts in a document
with a smaller doc_id. Windows are dealt out by their content: each belongs
to the smallest hash of the word groups in it, so equal windows meet in the
same shard. Consecutive windows of one hash travel as one piece of text.
Hashes that occur in one document only cannot lead to a repetition, and
their pieces are never made. Equal pieces are indexed once. Each shard
builds a compressed index of its pieces and searches all of them backwards,
which tells for every window the first document that holds it.

A passage that many documents share gives its hash to a piece of each of
them, with the words around it. Where that makes too many pieces for one
shard, they are cut again by hashes of whole windows. The windows around the
passage then fall away, as only one document has them, and those of the
passage spread over the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.llm.fm_index import WordIndex
from tidetable.llm.support import materialize, read_table, whole_text

WINDOW_WORDS = 50
GROUP_WORDS = 8
# Windows in one piece at most, and pieces in a shard on average. One hash may
# bring a quarter of them.
PIECE_WINDOWS = 64
SHARD_PIECES = 8_000
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def window_hashes(words: list[bytes], window: int, group: int = GROUP_WORDS) -> np.ndarray:
    """For each window of words, the smallest hash of its groups of ``group`` words."""
    group = min(group, window)
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    up, down = _POWERS.get(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined + np.uint64(1)) * up[: len(joined)], out=sums[1:])
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][: len(words) - group + 1]
    hashed = (sums[ends[group - 1 :]] - sums[starts]) * down[starts]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    span, covered = window - group + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        hashed = np.minimum(hashed[:-step], hashed[step:])
        covered += step
    return hashed.view(np.int64)


def _runs(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, one after the last, and hash of each piece."""
    at = np.arange(len(hashed))
    opens = np.r_[True, hashed[1:] != hashed[:-1]]
    since = at - np.maximum.accumulate(np.where(opens, at, 0))
    first = np.flatnonzero(since % PIECE_WINDOWS == 0)
    return first, np.r_[first[1:], len(hashed)], hashed[first]


def _shared_keys(texts: DataFrame, window: int, group: int) -> DataFrame:
    """doc_id, part, at and ``keys``: the hashes of a text that another
    document has as well."""

    @F.arrow_udf("array<bigint>")
    def keys_of(texts: pa.Array) -> pa.Array:
        words = [t.encode().split() for t in texts.to_pylist()]
        return pa.array([np.unique(window_hashes(w, window, group)) if len(w) >= window else [] for w in words], pa.list_(pa.int64()))

    keys = materialize(texts.select("doc_id", "part", "at", keys_of("text").alias("keys")), "passage-keys")
    keys = keys.select("doc_id", "part", "at", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return keys.join(shared, "key", "left_semi").groupBy("doc_id", "part", "at").agg(F.collect_set("key").alias("keys"))


def _cut(texts: DataFrame, window: int, group: int) -> DataFrame:
    """The pieces of ``texts`` (with ``keys``): doc_id, part, at (first word
    in the document), key, words and piece (the hash of the words)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, part, at, text, keys in zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "at", "text", "keys"))):
                words = text.encode().split()
                first, end, hashed = _runs(window_hashes(words, window, group))
                wanted = np.isin(hashed, np.array(keys, np.int64))
                for a, b, key in zip(first[wanted].tolist(), end[wanted].tolist(), hashed[wanted].tolist()):
                    rows.append((doc, part, at + a, key, b" ".join(words[a : b + window - 1])))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "part", "at", "key", "words"])

    pieces = texts.select("doc_id", "part", "at", "text", "keys").mapInArrow(cut, "doc_id bigint, part bigint, at int, key bigint, words binary")
    return pieces.withColumn("piece", F.xxhash64("words"))


def _distinct(pieces: DataFrame) -> DataFrame:
    """Equal pieces once, with the first document that has them."""
    return pieces.groupBy("key", "piece", "words").agg(F.min("doc_id").alias("first_doc"))


def _search_shard(rows: pa.Table, window: int) -> pa.Table:
    """Index the pieces of a shard and search them: for each piece, the runs
    of windows that have the same first document."""
    numbers: dict[bytes, int] = {}
    pieces = [[numbers.setdefault(w, len(numbers) + 1) for w in p.split()] for p in rows["words"].to_pylist()]
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    starts = np.r_[0, (lengths + 1).cumsum()[:-1]]
    text = np.fromiter((w for p in pieces for w in (*p, 0)), np.int64)
    holder = np.repeat(np.asarray(rows["first_doc"]), lengths + 1)
    found = WordIndex(text, window).first_holder(text, starts, lengths, holder)
    piece = np.repeat(np.arange(len(pieces)), lengths + 1)
    at = np.flatnonzero(np.arange(len(text)) - starts[piece] <= lengths[piece] - window)
    opens = np.r_[True, (found[at][1:] != found[at][:-1]) | (piece[at][1:] != piece[at][:-1])]
    first = at[opens]
    last = np.r_[at[np.flatnonzero(opens)[1:] - 1], at[-1]]
    of = piece[first]
    return pa.table({
        "key": rows["key"].take(pa.array(of)), "piece": rows["piece"].take(pa.array(of)), "held_by": found[first],
        "a": (first - starts[of]).astype(np.int32), "b": (last - starts[of] + window).astype(np.int32),
    })


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, text without repeated passages, n_words (before) and
    n_removed, one row for each row of ``docs``.

    Words are what lies between ASCII white space; those that stay are
    joined by single spaces. A word goes if any window of ``window`` words
    over it also starts in a document with a smaller doc_id. A null text has
    no words. Rows without doc_id lose nothing and take nothing from others;
    rows with the same doc_id do not count as earlier than each other.
    """
    docs = docs.select("doc_id", whole_text().alias("text")).withColumn("part", F.xxhash64("text"))
    place = ["doc_id", "part", "at"]
    texts = docs.where("doc_id is not null").withColumn("at", F.lit(0))
    pieces = materialize(_cut(texts.join(_shared_keys(texts, window, GROUP_WORDS), place), window, GROUP_WORDS), "passages")
    distinct = materialize(_distinct(pieces), "pieces")
    crowded = materialize(distinct.groupBy("key").count().where(F.col("count") > SHARD_PIECES // 4).select("key"), "crowded")
    texts = pieces.join(crowded, "key", "left_semi").select(*place, F.col("words").cast("string").alias("text"))
    # Their windows overlap, so only where they are is kept for each document, and their words once.
    again = _cut(materialize(texts.join(_shared_keys(texts, window, window), place), "crowded-passages"), window, window)
    distinct = distinct.join(crowded, "key", "left_anti").unionByName(_distinct(again))
    distinct = materialize(distinct, "searched")
    shards = F.lit(max(1, ceil(distinct.count() / SHARD_PIECES)))
    held = distinct.groupBy(F.pmod(F.xxhash64("key"), shards)).applyInArrow(
        lambda rows: _search_shard(rows, window), "key bigint, piece bigint, held_by bigint, a int, b int"
    )
    placed = pieces.join(crowded, "key", "left_anti").unionByName(again).select(*place, "key", "piece")
    found = placed.join(held, ["key", "piece"]).where("held_by < doc_id")
    spans = found.groupBy("doc_id", "part").agg(
        F.collect_list(F.struct((F.col("at") + F.col("a")).alias("a"), (F.col("at") + F.col("b")).alias("b"))).alias("spans")
    )

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, before, removed = [], [], []
        for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
            words = text.encode().split()
            before.append(len(words))
            if cuts:
                stays = np.ones(len(words), bool)
                for cut in cuts:
                    stays[cut["a"] : cut["b"]] = False
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            removed.append(before[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    out = docs.join(spans, ["doc_id", "part"], "left").select("doc_id", remove("text", "spans").alias("new"))
    return out.select("doc_id", "new.text", "new.n_words", "new.n_removed")


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an
    earlier one holds: doc_id, n_words, n_removed and the digest of the kept
    words."""
    kept = drop_repeated_passages(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
