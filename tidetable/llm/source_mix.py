"""Mixing sources to target weights by balanced sampling.

Every source gets a target number of words. Where that is more than the
source has, its documents are taken once and some of them again; where it
is less, only some are taken. Which ones is decided by the cube method: each
document starts with the same fractional probability, and probabilities are
moved along directions that change neither the expected number of words nor
the expected number of documents, until all but two are 0 or 1. That runs
in blocks of documents side by side. What the blocks leave, with some small
documents of one block, is the landing problem of a source: it is rounded
from the largest document down, each one so that the words taken stay as
near as can be to those expected.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidetable.llm.support import DOCUMENT_COLUMNS, materialize, read_table, whole_text

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_TIMES = 2.0
BLOCK_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"
LANDING_ROWS = 200
EXACT = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most_times: float = MOST_TIMES
) -> DataFrame:
    """Columns source, source_size, n_docs and target, one row for a source.

    Sources in the order of their names, a missing one last, get the weights
    in turn and share ``budget`` times all words by weight. No target
    exceeds ``most_times`` the words of its source; what is over is shared
    among the others, again by weight. That settles at a common number of
    words per unit of weight, which is the largest of the levels that follow
    from filling up the sources one by one, the scarcest first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    totals = totals.withColumn("_weight", weight).withColumn("_cap", most_times * F.col("source_size"))
    by_need = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    totals = totals.withColumn("_level", left / F.sum("_weight").over(onwards))
    level = F.max("_level").over(everything)
    target = F.least(F.col("_cap"), level * F.col("_weight"))
    return totals.select("source", "source_size", "n_docs", target.alias("target"))


def balance(sizes: list[int], chances: list[float], draw: random.Random) -> list[float]:
    """Move ``chances`` to 0 or 1, all but two at most, keeping their sum and
    their sum weighted by ``sizes``."""
    chances, open_ = list(chances), []
    for k in range(len(sizes)):
        if not EXACT < chances[k] < 1 - EXACT:
            chances[k] = round(chances[k])
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[i] for i in open_)
        way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        moves = [(chances[i], w) for i, w in zip(open_, way) if w]
        ahead = min((1 - p) / w if w > 0 else p / -w for p, w in moves)
        back = min(p / w if w > 0 else (1 - p) / -w for p, w in moves)
        step = ahead if draw.random() * (ahead + back) < back else -back
        for i, w in zip(open_, way):
            chances[i] += step * w
            if not EXACT < chances[i] < 1 - EXACT:
                chances[i] = round(chances[i])
        open_ = [i for i in open_ if 0 < chances[i] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Round ``chances``, given from the largest document down, so that the
    words taken stay nearest to those expected."""
    over, out = 0.0, []
    for size, chance in zip(sizes, chances):
        take = abs(over + size * (1 - chance)) < abs(over - size * chance)
        over += size * (take - chance)
        out.append(float(take))
    return out


def _settle_groups(units: DataFrame, by: list[str], landing: bool) -> DataFrame:
    """Settle each group of ``units`` in a task, from the largest document
    down. The first block of a source leaves its smallest for the landing."""

    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        sizes, chances = rows["size"].to_pylist(), rows["chance"].to_pylist()
        if landing:
            chances = land(sizes, chances)
        else:
            block = rows["block"][0].as_py()
            upto = len(sizes) - min(LANDING_ROWS, len(sizes) // 2) * (block == 0)
            draw = random.Random(f"{rows['source'][0].as_py()} {block} {len(sizes)}")
            chances = balance(sizes[:upto], chances[:upto], draw) + chances[upto:]
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    return units.groupBy(*by).applyInArrow(settle, units.schema)


def mix_sources(sizes: DataFrame, targets: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often to take each document: ``sizes`` (doc_id, source, size) with
    the columns source_size, target and ``copies``.

    A source's copies hold nearly its target in words. Rows that agree in
    doc_id, source and size are one document and are all taken equally
    often. Runs over the same rows agree, however they are partitioned. A
    source without words has the target 0 and none of it is taken.
    """
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("times"))
    of = targets.select(F.col("source").alias("_source"), "source_size", "n_docs", "target")
    units = units.join(of, F.col("source").eqNullSafe(F.col("_source")))
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    blocks = F.ceil(F.col("n_docs") / block_rows)
    units = units.select(
        "doc_id", "source", F.col("size").alias("one_size"), (F.col("size") * F.col("times")).alias("size"),
        F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"), "source_size", "target",
        F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"),
    )
    settled = materialize(_settle_groups(units, ["source", "block"], landing=False), "mix")
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    rest = _settle_groups(settled.where(is_open), ["source"], landing=True)
    settled = settled.where(~is_open).unionByName(rest)
    chosen = settled.select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("one_size").alias("_size"),
        "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    return sizes.join(chosen, same & (F.col("size") == F.col("_size"))).drop("_doc", "_source", "_size")


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words of each document."""
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    return materialize(docs.select("doc_id", "source", size.alias("size")), "word-counts")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents: doc_id, size, source_size, target (its
    source's) and taken, the words that the mix takes of the document,
    repeats counted."""
    sizes = word_counts(read_table(spark, tables, "documents"))
    mixed = mix_sources(sizes, source_targets(sizes))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def source_mix_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: documents as often as the mix takes them. Rows that
    share a doc_id are all taken as often as the one that is taken most. A
    source without words, null texts included, is left out; an empty table
    gives no rows."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    sizes = word_counts(docs)
    copies = mix_sources(sizes, source_targets(sizes)).groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc"))).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*DOCUMENT_COLUMNS)
