"""SimHash fingerprints of word shingles and groups of near-duplicates."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.llm.components import connected_components
from tidetable.llm.hamming_index import near_links
from tidetable.llm.support import DOCUMENT_COLUMNS, materialize, read_table, whole_text

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Shingles of a text that are hashed before their bits are counted.
AT_ONCE = 50_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text, signed.

    Words are what lies between ASCII white space, with A-Z in lower case. A
    bit is set if it is set in more than half the XXH64 hashes of the word
    shingles, repeats included. A text with fewer words than a shingle is
    one shingle; a text without words has the fingerprint 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    count = max(1, len(words) - shingle_words + 1)
    ends = ends[-count:] - 1
    set_bits = np.zeros(64, np.int64)
    for k in range(0, count, AT_ONCE):
        shingles = [joined[i:j] for i, j in zip(starts[k : min(k + AT_ONCE, count)].tolist(), ends[k : k + AT_ONCE].tolist())]
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8)
        set_bits += np.unpackbits(digests.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > count).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text as a bigint."""

    @F.arrow_udf("bigint")
    def codes(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()], pa.int64())

    return codes(text)


def near_duplicates(
    docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Columns doc_id, code, component_id and text_hash, one row for each
    document.

    Documents whose codes differ in at most ``max_bits`` bits are linked, and
    a component is named by the smallest doc_id that links lead to. Equal
    codes are one node of the link graph, so copies cost no comparisons. A
    null text counts as empty. A row without doc_id links others like any
    other row but never names a component; an empty table gives no rows.
    """
    codes = docs.select("doc_id", fingerprint_column(whole_text(), shingle_words).alias("code"), F.xxhash64(whole_text()).alias("text_hash"))
    codes = materialize(codes, "simhash")
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("id"))
    # Codes stand for themselves as nodes: a code may have no doc_id.
    links = near_links(distinct.select("code", F.col("code").alias("id")), max_bits)
    groups = connected_components(links).select(F.col("id").alias("code"), "component")
    named = distinct.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(names, "component").select("code", "component_id")
    return codes.join(named, "code").select("doc_id", "code", "component_id", "text_hash")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and the
    smallest doc_id of its group of near-duplicates."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: one document of each group stays, the one with the
    smallest doc_id, once if its row is repeated. Documents without an id
    cannot be told apart as members of a group and stay. Of rows that share a
    doc_id but not a text, each is judged by its own group."""
    found = near_duplicates(docs)
    surplus = found.where("doc_id <> component_id").select("doc_id", "text_hash").distinct()
    kept = docs.select(*DOCUMENT_COLUMNS, F.xxhash64(whole_text()).alias("text_hash"))
    kept = kept.join(surplus, ["doc_id", "text_hash"], "left_anti").select(*DOCUMENT_COLUMNS)
    return kept.dropDuplicates(["doc_id", "text"])
