"""Hard negatives: rows of another label that score almost like a positive.

Anchors are clustered by direction. For each cluster, the candidates are
sorted once by the largest inner product that any of its anchors could have
with them: the angle between candidate and centre, less the largest angle
between an anchor and the centre, bounds it. Every anchor of the cluster
then walks the same list, and stops where the bound shows that nothing
further on can be among its results.

Positives are found first. Their scores set the band in which the negatives
must lie, and a second walk over the lists finds those.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidetable.llm.support import hashed_sample, materialize

# Anchors that walk a list side by side, and candidates in one list.
ANCHORS = 1_000
CANDIDATES = 40_000
MOST_CLUSTERS = 256
# Anchors that the centres are fitted to. Any centres give right results.
SAMPLE = 4_096
# Rounding of the bounds, in radians and as a share of a score.
SLACK = 1e-6


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def _centres(vectors: np.ndarray, wanted: int) -> np.ndarray:
    """Centres of clusters by direction (spherical k-means)."""
    vectors = _directions(vectors)
    centres = vectors[:wanted]
    for _ in range(8):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _directions(sums), centres)
    return centres


def _walk(asks: dict, items: dict, centre: np.ndarray, spread: float, k: int) -> list[tuple]:
    """Results of each ask among the items: (its number, items' places).

    An ask wants the ``k`` best items of its own label, or of any other, with
    100 times the score between ``low`` and ``high``. Items are in the order
    of vec_id, so that of equal scores the first one counts.
    """
    norms = np.linalg.norm(items["v"], axis=1)
    angle = np.arccos(np.clip(_directions(items["v"]) @ centre, -1, 1))
    bound = norms * np.cos(np.clip(angle - spread - SLACK, 0, np.pi))
    order = np.argsort(-bound, kind="stable")
    lengths = np.linalg.norm(asks["v"], axis=1)
    floor = asks["low"] / 100
    best = [(np.empty(0), np.empty(0, np.int64))] * len(floor)
    going, start, size = np.flatnonzero(asks["low"] <= asks["high"]), 0, 512
    while len(going) and start < len(order):
        reach = lengths[going] * bound[order[start]]
        going = going[reach + np.abs(reach) * SLACK + SLACK >= floor[going]]
        some = order[start : start + size]
        # Asks of one anchor share its products.
        anchors, of = np.unique(asks["anchor"][going], return_index=True)
        products = asks["v"][going[of]] @ items["v"][some].T
        for ask, scores in zip(going.tolist(), products[np.searchsorted(anchors, asks["anchor"][going])]):
            fits = (items["label"][some] == asks["label"][ask]) == asks["same"][ask]
            fits &= (scores >= floor[ask]) & (100 * scores >= asks["low"][ask]) & (100 * scores <= asks["high"][ask])
            at = np.flatnonzero(fits & (items["vec_id"][some] != asks["anchor"][ask]))
            if len(at):
                found, places = np.r_[best[ask][0], scores[at]], np.r_[best[ask][1], some[at]]
                first = np.lexsort((places, -found))[:k]
                best[ask] = found[first], places[first]
                if len(first) == k:
                    floor[ask] = max(floor[ask], best[ask][0][-1])
        start, size = start + size, min(2 * size, 8_192)
    return [(ask, places, found) for ask, (found, places) in enumerate(best) if len(places)]


def _search(asks: DataFrame, rows: DataFrame, centres: np.ndarray, spread: list[float], blocks: list[int], k: int) -> DataFrame:
    """The ``k`` best rows of each ask: anchor_id, slot, rank, vec_id, score."""
    width = centres.shape[1]
    parts = max(1, ceil(rows.count() / CANDIDATES))
    lists = F.array(*[F.struct(F.lit(c).alias("cluster"), F.lit(b).alias("block")) for c, n in enumerate(blocks) for b in range(n)])
    items = rows.select("vec_id", "label", "v", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.explode(lists).alias("l")).select("*", "l.*").drop("l")
    asks = asks.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")).alias("part"))

    def solve(found: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(found["vec_id"]), kind="stable")
        found = found.take(pa.array(order)).combine_chunks()
        asking = np.asarray(found["low"].is_valid())
        columns = {c: found[c].to_numpy() for c in ("vec_id", "label", "slot", "low", "high", "same")}
        columns["v"] = np.asarray(found["v"].combine_chunks().flatten(), np.float64).reshape(-1, width)
        items = {c: columns[c][~asking] for c in ("vec_id", "label", "v")}
        asks = {c: columns[c][asking] for c in columns} | {"anchor": columns["vec_id"][asking]}
        asks["same"] = asks["same"].astype(bool)
        cluster = found["cluster"][0].as_py()
        out = _walk(asks, items, centres[cluster], spread[cluster], k)
        of = np.repeat([ask for ask, _, _ in out], [len(p) for _, p, _ in out]).astype(np.int64)
        places = np.concatenate([p for _, p, _ in out] or [np.empty(0, np.int64)])
        scores = np.concatenate([s for _, _, s in out] or [np.empty(0)])
        return pa.table({
            "anchor_id": asks["anchor"][of], "slot": pa.array(asks["slot"][of].astype(np.int64)),
            "vec_id": items["vec_id"][places], "score": scores.astype(np.int64),
        })

    both = asks.unionByName(items, allowMissingColumns=True)
    found = both.groupBy("cluster", "block", "part").applyInArrow(solve, "anchor_id bigint, slot bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score for the anchors, the rows where the SQL condition
    ``anchors`` holds.

    ``vectors`` has vec_id, label and ``v`` (array<bigint>). An anchor's
    positives are the ``positives`` rows of its label with the largest inner
    products. Each has up to ``negatives`` rows of other labels whose score is
    between ``low`` and ``high`` % of its own, best first. Ties go to the
    smaller vec_id. Rows with a null in any of the three columns take no part,
    nor do vectors whose length is not the commonest one. Of rows with the
    same vec_id, one counts. Scores must stay below 2**46.
    """
    rows = vectors.where("vec_id is not null and label is not null and v is not null")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "v")).alias("r")).select("vec_id", "r.*")
    rows = materialize(rows, "vectors")
    width = rows.agg(F.mode(F.size("v"), True)).first()[0] or 1
    rows = rows.where(F.size("v") == width)
    asking = rows.where(anchors)
    sample = hashed_sample(asking.select("vec_id", "v"), "vec_id", SAMPLE).collect()
    wanted = min(MOST_CLUSTERS, max(1, ceil(asking.count() / ANCHORS)))
    centres = _centres(np.array([r["v"] for r in sample] or [[1] * width], np.float64), wanted)

    @F.arrow_udf("struct<cluster: int, angle: double>")
    def nearest(v: pa.Array) -> pa.Array:
        near = _directions(np.asarray(v.flatten(), np.float64).reshape(-1, width)) @ centres.T
        cluster = near.argmax(axis=1)
        angle = np.arccos(np.clip(near[np.arange(len(near)), cluster], -1, 1))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(angle)], ["cluster", "angle"])

    asking = materialize(asking.select("*", nearest("v").alias("n")).select("vec_id", "label", "v", "n.*"), "anchors")
    sizes = {r["cluster"]: r for r in asking.groupBy("cluster").agg(F.count("*").alias("n"), F.max("angle").alias("spread")).collect()}
    blocks = [ceil(sizes[c]["n"] / ANCHORS) if c in sizes else 0 for c in range(len(centres))]
    spread = [sizes[c]["spread"] if c in sizes else 0.0 for c in range(len(centres))]
    if not sizes:
        blocks[0] = 1
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*[F.lit(max(1, n)) for n in blocks]), F.col("cluster") + 1)).cast("int")
    asking = asking.select("vec_id", "label", "v", "cluster", block.alias("block"))

    anything = [F.lit(0).cast("bigint").alias("slot"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(True).alias("same")]
    best = materialize(_search(asking.select("*", *anything), rows, centres, spread, blocks, positives), "positives")
    best = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    band = [F.col("positive_id").alias("slot"), *[(F.col("positive_score") * p).cast("double").alias(n) for n, p in (("low", low), ("high", high))], F.lit(False).alias("same")]
    asks = asking.join(best, F.col("vec_id") == F.col("anchor_id")).select(*asking.columns, *band)
    found = _search(asks, rows, centres, spread, blocks, negatives)
    found = found.select("anchor_id", F.col("slot").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
