"""Documents that share most of their word n-grams, by Jaccard similarity.

Documents meet through signatures of the rarest n-grams in their sets. An
n-gram that few documents hold is a signature by itself. Frequent ones say
little alone: they are dealt into classes, and every two of a class in one
document make a signature. A prefix of the ordered set is extended until so
many signatures would have to miss that the similarity could not be reached
without one in common. Each class has so few members in a prefix that the
number of signatures stays in proportion to the text.

Each signature says how much of the set can still be in common with a text
that shares this one first. Pairs whose sizes ask for more are passed over
there: had they an earlier signature in common, they meet under that.

Only connectivity is wanted. In each round, those who are apart from the
largest group of a signature's holders are compared with one of its members,
which joins groups of copies quickly. When that finds little more, those
still apart are compared with all holders. Nothing is compared that is
connected already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.llm.components import connected_components
from tidetable.llm.support import materialize, read_table, whole_text

SHINGLE_WORDS = 5
PERCENT = 80
# Counters that n-grams share, by hash. Their number is fixed, whatever the
# size of the corpus; they only decide the order, never what is found.
COUNTERS = 1 << 16
# 64-bit words of the two sketches of a set. The wide one serves long texts,
# and is looked up for the pairs only that the narrow one leaves open.
SKETCHES = {"sketch": 8, "wide_sketch": 128}
LONG = 300
# Rounds go on while one in so many comparisons finds a link.
PAYS = 10
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_NO_SIGNATURES = np.empty(0, np.uint64), np.empty(0, np.int64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def shingles(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct word n-grams of a text, in ascending order;
    with fewer words, one of the whole sequence; none without words."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    found = hashed[:count].copy()
    for k in range(1, width):
        found = found * _STEP + hashed[k : k + count]
    return np.unique(_mixed(found))


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _classes(size: int) -> int:
    """Classes of frequent n-grams for sets of about this size."""
    return 1 << max(0, (size // 8).bit_length() - 1)


def signatures(found: np.ndarray, held: np.ndarray, frequent_from: float, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set of n-grams, and the reach of each: the most
    members that the set has in common with another one whose first common
    signature this is. Two sets as similar as ``percent`` have one in common
    whose reach allows it. ``held`` has the count of each counter; n-grams
    are frequent from a count of ``frequent_from`` on."""
    size = len(found)
    least = -(-size * percent // 100)  # n-grams in common with a similar set, and its size
    wanted = size - least + 1
    counts = held[_counter(found)]
    order = np.lexsort((found, counts))
    found, rare = found[order], int((counts < frequent_from).sum())
    if rare >= wanted or size == 1:
        return found[:wanted], size - np.arange(min(wanted, size))
    out, reach, frequent = [found[:rare]], [size - np.arange(rare)], found[rare:]
    # Similar sets differ in size, but by less than one step of classes.
    for classes in {_classes(least), _classes(size)}:
        of = (_mixed(frequent + np.uint64(1)) & np.uint64(classes - 1)).astype(np.int64)
        gain = np.ones(len(of), np.int64)
        gain[np.unique(of, return_index=True)[1]] = 0  # the first of a class has no partner
        taken = int(np.searchsorted(gain.cumsum(), wanted - rare)) + 1
        by_class = np.argsort(of[:taken], kind="stable")
        of, some = of[by_class], frequent[by_class]
        for step in range(1, taken):
            same = of[step:] == of[:-step]
            if not same.any():
                break
            out.append(_mixed(some[:-step][same] * _STEP + some[step:][same] + np.uint64(classes)))
            # Before the second of its pair, each class has one common member at most.
            reach.append(np.minimum(len(frequent), classes + len(frequent) - by_class[step:][same]))
    return np.concatenate(out), np.concatenate(reach)


def _held(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the n-grams of each counter."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, _counter(shingles(text.as_py(), width)), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": at.astype(np.int32), "n": total[at]})

    found = texts.mapInArrow(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(COUNTERS, np.int64)
    held[np.asarray(found["counter"])] = np.asarray(found["n"])
    return held


def _sketch(found: np.ndarray, width: int) -> np.ndarray:
    """For each bit, whether an odd number of the n-grams fall on it. The
    sketches of two sets differ in no more bits than the sets in members."""
    odd = np.bincount((found & np.uint64(64 * width - 1)).astype(np.int64), minlength=64 * width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``pairs`` (a, b) of texts whose n-grams are similar enough. Texts
    are fetched only where the sketches leave that open."""
    for sketch in SKETCHES:
        for side in ("a", "b"):
            pairs = pairs.join(nodes.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col(sketch).alias(f"of_{side}")), side)
        # A text without this sketch differs in no bits, and stays open.
        bits = F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        differ = F.aggregate(bits, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0)))
        pairs = pairs.where(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b")
        pairs = materialize(pairs, "ngram-candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts.join(ids, "id", "left_semi").dropDuplicates(["id"])

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        last, set_a, found = None, None, []
        for x, y in zip(a, b):
            x = x.as_py()
            if x != last:
                last, set_a = x, shingles(x, width)
            set_b = shingles(y.as_py(), width)
            both = len(np.intersect1d(set_a, set_b, assume_unique=True))
            found.append(100 * both >= percent * (len(set_a) + len(set_b) - both))
        return pa.array(found, pa.bool_())

    pairs = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    pairs = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return pairs.where(alike("text_a", "text_b")).select("a", "b")


def _connected(holders: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """(id, group) of the texts that links connect, from the signatures they
    hold (signature, reach, id, n: the number of n-grams)."""
    links = tried = groups = None
    number, paying = 0, True
    # What two sets have in common if they are just similar enough.
    within_reach = F.least("reach", "reach_x") * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    while True:
        now = holders.withColumn("group", F.col("id"))
        if groups is not None:
            now = holders.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
        now = materialize(now, "ngram-groups")
        # Any member will do as the centre of a group; each round takes others.
        drawn = F.struct(F.xxhash64("id", F.lit(number)).alias("draw"), F.col("id").alias("x"), F.col("n").alias("m"), F.col("reach").alias("reach_x"))
        main = now.groupBy("signature", "group").agg(F.count("*").alias("size"), F.min(drawn).alias("centre")).groupBy("signature")
        main = main.agg(F.max_by(F.struct(F.col("group").alias("main"), "centre"), F.struct("size", "group")).alias("of"), F.count("*").alias("groups"))
        main = materialize(main.where("groups > 1").select("signature", "of.main", "of.centre.x", "of.centre.m", "of.centre.reach_x"), "ngram-centres")
        pairs = now.join(main, "signature").where(F.col("group") != F.col("main"))
        if not paying:
            apart = pairs.select("signature", "main", F.col("id").alias("x"), F.col("n").alias("m"), F.col("reach").alias("reach_x"), F.col("group").alias("own"))
            once = (F.col("group") == F.col("main")) | (F.col("id") < F.col("x"))
            pairs = apart.join(now, "signature").where((F.col("group") != F.col("own")) & once)
        pairs = pairs.where(within_reach).select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct()
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "ngram-pairs")
        found = materialize(_similar(pairs, nodes, texts, percent, width), "ngram-links")
        links, tried = (found, pairs) if links is None else (links.unionByName(found), tried.unionByName(pairs))
        groups = connected_components(links).withColumnRenamed("component", "group")
        if not paying:
            return groups
        number, paying = number + 1, found.count() * PAYS > pairs.count()


def similar_documents(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id, one row for each document.

    Documents are linked if they have at least ``percent`` % of their
    distinct word n-grams in common, A-Z counting as a-z. A component is
    named by the smallest doc_id that links lead to. A text with fewer words
    is one n-gram; texts without words, and nulls, have none and no links. A
    row without doc_id links others but never names a component, unless it
    is alone. An empty table gives no rows.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("id", F.xxhash64("text"))
    held = _held(texts.select("text"), width)
    # A counter that holds a frequent n-gram has over twice the usual count.
    frequent_from = 2 * float(np.median(held[held > 0])) + 8 if held.any() else 0.0

    @F.arrow_udf("struct<set: bigint, n: bigint, sketch: array<bigint>, wide_sketch: array<bigint>, signatures: array<struct<signature: bigint, reach: int>>>")
    def describe(texts: pa.Array) -> pa.Array:
        import xxhash

        sets, sizes, sketches, found = [], [], {name: [] for name in SKETCHES}, [_NO_SIGNATURES]
        for text in texts:
            of = shingles(text.as_py(), width)
            sets.append(xxhash.xxh64_intdigest(of.tobytes()) - (1 << 63)), sizes.append(len(of))
            for name, words in SKETCHES.items():
                # Short texts leave no question that a wide sketch could settle.
                sketches[name].append(_sketch(of, words) if name == "sketch" or len(of) > LONG else np.empty(0, np.int64))
            found.append(signatures(of, held, frequent_from, percent) if len(of) else _NO_SIGNATURES)
        ends = np.cumsum([len(f) for f, _ in found]).astype(np.int32)
        hashes, reach = (np.concatenate(part) for part in zip(*found))
        both = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(reach.astype(np.int32))], ["signature", "reach"])
        lists = pa.ListArray.from_arrays(pa.array(ends), both)
        return pa.StructArray.from_arrays([pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), *[pa.array(s, pa.list_(pa.int64())) for s in sketches.values()], lists], ["set", "n", *SKETCHES, "signatures"])

    found = materialize(texts.select("doc_id", "id", describe("text").alias("d")).select("doc_id", "id", "d.*"), "ngram-sets")
    # Equal sets are one node of the link graph, named by one of their texts.
    nodes = found.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.min("n").alias("n"), *[F.first(c).alias(c) for c in (*SKETCHES, "signatures")])
    nodes = materialize(nodes, "ngram-nodes")
    holders = nodes.select("id", "n", F.inline("signatures"))
    shared = holders.groupBy("signature").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # Written out, so that joins are free to split a signature that very many hold.
    shared = materialize(shared.select("signature"), "ngram-shared")
    groups = _connected(materialize(holders.join(shared, "signature"), "ngram-holders"), nodes, texts, percent, width)

    sets = nodes.select("set", "id").join(groups, "id", "left").select(F.col("set").alias("_set"), F.coalesce("group", "id").alias("group"))
    members = found.where("n > 0").select("doc_id", "n", "set").join(sets, F.col("set") == F.col("_set")).select("doc_id", "n", "group")
    members = materialize(members, "ngram-members")
    names = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = members.join(materialize(names, "ngram-names"), "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return named.unionByName(found.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the number of its word 5-grams and the smallest
    doc_id of its group of documents that share 80 % of them."""
    return similar_documents(read_table(spark, tables, "documents"))
