"""Exact nearest vectors by inner product, with a Voronoi join.

Vectors become integers first. One more coordinate gives all of them the
same length, after which the largest inner products are the smallest
distances. Queries and data are grouped around pivots. The distances of data
to the pivots, summarised by group, bound how far the k-th neighbour of any
query of a group can be, so that each group of queries receives only the
data that may lie within its bound, and solves its part alone.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidetable.llm.support import hashed_sample, materialize, read_table

NEIGHBOURS = 20
# Queries and data rows that are compared with each other in one task.
QUERY_ROWS = 1_000
DATA_ROWS = 40_000
MOST_PIVOTS = 256
# Rounding of the distances, which may only ever widen a bound.
SLACK = 1e-6


def integer_vector(embedding: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is
    null, empty, or holds a null or a non-finite component."""
    x = embedding.cast("array<double>")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))) & ~F.isnan(v))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(-1, width)


def _distances(vectors: np.ndarray, pivots: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """From each vector to each pivot, the levelling coordinate included; a
    query has 0 there."""
    squares = (vectors * vectors).sum(axis=1)
    level = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest - squares, 0))
    all_ = np.c_[vectors, level]
    square = (all_ * all_).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * all_ @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` best partners of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id (bigint) and ``v`` (array<bigint>); ``queries``
    says which rows are queries. Scores are inner products; ties go to the
    smaller vec_id, and rows with the query's own vec_id are no partners.
    Null vectors, and those whose length is not the commonest one, take no
    part. Fewer than ``k`` partners are all returned. Rows with the same
    vec_id are one query and one partner, and their best score counts.
    """
    vectors = materialize(vectors.where("v is not null and vec_id is not null").select("vec_id", "v", queries.alias("asks")), "vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    shape = vectors.agg(F.mode(F.size("v"), True), F.count("*"), F.count_if("asks")).first()
    width, rows, asking = shape[0] or 1, shape[1], shape[2]
    vectors = vectors.where(F.size("v") == width)
    longest = vectors.agg(F.max(squares)).first()[0] or 0.0

    wanted = min(MOST_PIVOTS, max(1, ceil(asking / QUERY_ROWS)))
    seeds = hashed_sample(vectors.where("asks").select("vec_id", "v"), "vec_id", wanted).collect()
    pivots = np.array([[*r["v"], 0.0] for r in seeds] or [[0.0] * (width + 1)])

    @F.arrow_udf("array<double>")
    def to_pivots(v: pa.Array, query: pa.Array) -> pa.Array:
        found = _distances(_matrix(v, width), pivots, longest, query[0].as_py() if len(query) else False)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(pivots), dtype=np.int32), pa.array(found.ravel()))

    nearest_pivot = F.array_position("d", F.array_min("d")).cast("int") - 1
    data = vectors.select("vec_id", "v", to_pivots("v", F.lit(False)).alias("d"))
    asks = vectors.where("asks").select("vec_id", "v").distinct().select("vec_id", "v", to_pivots("v", F.lit(True)).alias("d"))
    asks = asks.select("vec_id", "v", nearest_pivot.alias("cell"), F.array_min("d").alias("off"))

    # Summaries: how far a cell's queries lie from its pivot, and the k + 1 vec_ids closest to the pivot.
    reach = {r["cell"]: (r["far"], r["n"]) for r in asks.groupBy("cell").agg(F.max("off").alias("far"), F.count("*").alias("n")).collect()}
    closest = _closest(data, len(pivots), k + 1)
    limits = [reach[i][0] * 2 + closest[i] + SLACK if i in reach else -1.0 for i in range(len(pivots))]
    blocks = [ceil(reach[i][1] / QUERY_ROWS) if i in reach else 0 for i in range(len(pivots))]

    cells = F.array(*[F.struct(F.lit(i).alias("cell"), F.lit(float(limit)).alias("limit"), F.lit(n).alias("n")) for i, (limit, n) in enumerate(zip(limits, blocks))])
    parts = max(1, ceil(rows / DATA_ROWS))
    near = F.filter(F.zip_with(cells, "d", lambda c, d: F.when(d <= c["limit"], c)), lambda c: c.isNotNull())
    data = data.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.explode(near).alias("c"))
    data = data.select("vec_id", "v", "part", F.col("c.cell").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("c.n") - 1)).alias("block"), F.lit(False).alias("asks"))
    sizes = F.element_at(F.array(*[F.lit(max(1, n)) for n in blocks]), F.col("cell") + 1)
    asks = asks.select(
        "vec_id", "v", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")).alias("part"), "cell",
        F.pmod(F.xxhash64("vec_id"), sizes).cast("int").alias("block"), F.lit(True).alias("asks"),
    )

    def solve(rows: pa.Table) -> pa.Table:
        asking = np.asarray(rows["asks"].combine_chunks())
        ids, v = np.asarray(rows["vec_id"]), _matrix(rows["v"].combine_chunks(), width)
        order = np.flatnonzero(~asking)[np.argsort(ids[~asking], kind="stable")]
        data_v, out = v[order].T.copy(), []
        data_ids, first = np.unique(ids[order], return_index=True)
        at = np.flatnonzero(asking)
        for start in range(0, len(at), 64):
            some = at[start : start + 64]
            products = v[some] @ data_v
            if len(first) < len(order):
                products = np.maximum.reduceat(products, first, axis=1)
            for query, scores in zip(ids[some].tolist(), products):
                scores[data_ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                found = np.flatnonzero((scores >= least) & (scores > -np.inf))
                found = found[np.argsort(-scores[found], kind="stable")][:k]
                out.append((np.full(len(found), query), data_ids[found], scores[found].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = asks.unionByName(data).groupBy("cell", "block", "part").applyInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _closest(data: DataFrame, pivots: int, count: int) -> list[float]:
    """For each pivot, the distance of the vec_id that is ``count``-th
    closest to it; infinite if there are fewer."""

    def smallest(batches):
        best, of = np.full((pivots, count), np.inf), np.zeros((pivots, count), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.asarray(batch["vec_id"])
            order = np.argsort(ids, kind="stable")
            ids, first = np.unique(ids[order], return_index=True)
            d = np.minimum.reduceat(np.asarray(batch["d"].flatten()).reshape(-1, pivots)[order], first).T
            near = np.argpartition(d, count - 1, axis=1)[:, :count] if len(ids) > count else np.tile(np.arange(len(ids)), (pivots, 1))
            best, of = np.c_[best, np.take_along_axis(d, near, 1)], np.c_[of, ids[near]]
            order = np.argsort(best, axis=1)
            best, of = np.take_along_axis(best, order, 1), np.take_along_axis(of, order, 1)
            # An id that an earlier batch brought as well counts where it is closer.
            best[np.tril(of[:, :, None] == of[:, None, :], -1).any(axis=2)] = np.inf
            order = np.argsort(best, axis=1)[:, :count]
            best, of = np.take_along_axis(best, order, 1), np.take_along_axis(of, order, 1)
        pivot, place = np.nonzero(best < np.inf)
        yield pa.RecordBatch.from_pydict({"pivot": pivot.astype(np.int32), "vec_id": of[pivot, place], "d": best[pivot, place]})

    found = data.select("vec_id", "d").mapInArrow(smallest, "pivot int, vec_id bigint, d double")
    found = found.groupBy("pivot", "vec_id").agg(F.min("d").alias("d"))
    ranked = found.withColumn("place", F.row_number().over(Window.partitionBy("pivot").orderBy("d")))
    limits = {r["pivot"]: r["d"] for r in ranked.where(F.col("place") == count).collect()}
    return [limits.get(i, float("inf")) for i in range(pivots)]


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every vector whose
    vec_id is divisible by 20: query_id, rank, vec_id, score."""
    vectors = read_table(spark, tables, "embeddings")
    vectors = vectors.select("vec_id", integer_vector(F.col("embedding")).alias("v"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
