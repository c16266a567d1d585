"""Lines that many documents share, found with levelled sorted runs.

A run is a table of line keys with the number of documents that hold them,
sorted by key. Each batch of documents merge-anti-joins the keys that the
runs already show to be common, since counting those further changes
nothing, and adds the rest as a run of its own. When a level has gathered
enough runs, they are merged into one run of the next level, so their
number stays logarithmic in the number of batches.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.llm.support import DOCUMENT_COLUMNS, materialize, read_table, whole_text, without

WHITE_SPACE = b" \t\n\x0b\x0c\r"
MIN_DOCUMENTS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3


def line_keys(text: str) -> list[int]:
    """A 63-bit key for each line: its hash without white space at the ends
    and with A-Z in lower case. A line without anything left has the key 0."""
    import xxhash

    hashed = xxhash.xxh3_64_intdigest
    lines = [line.strip(WHITE_SPACE) for line in text.encode().lower().split(b"\n")]
    return [(hashed(line) >> 1 or 1) if line else 0 for line in lines]


class LineRuns:
    """Counts of documents by line key, in levelled sorted runs. The columns
    of a run are ``key`` (bigint) and ``n_docs`` (bigint)."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def _all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        out = runs[0] if runs else None
        for run in runs[1:]:
            out = out.unionByName(run)
        return out

    def add(self, keys: DataFrame) -> None:
        """Add a batch: ``keys`` has one row (``key``) for each document and
        distinct line of it."""
        run = keys.groupBy("key").agg(F.count("*").alias("n_docs"))
        known = self._all()
        if known is not None:
            run = run.join(known.where(F.col("n_docs") >= self.min_documents), "key", "left_anti")
        self._place(run, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(run.sortWithinPartitions("key"), "line-run"))
        if len(self.levels[level]) == self.runs_per_level:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self._place(merged.groupBy("key").agg(F.sum("n_docs").alias("n_docs")), level + 1)

    def common(self) -> DataFrame:
        """The keys (``key``) found in at least ``min_documents`` documents."""
        totals = self._all().groupBy("key").agg(F.sum("n_docs").alias("n_docs"))
        # Written out, so that a join with them is free to split a very common key.
        return materialize(totals.where(F.col("n_docs") >= self.min_documents).select("key"), "common-lines")


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """``docs`` with the lines gone that at least ``min_documents`` rows hold.

    ``text`` keeps the other lines in order, joined by newlines; ``n_lines``
    (before) and ``n_dropped`` are added, replacing columns of those names.
    Lines are the same if they differ only in white space at their ends or
    in the case of A-Z; blank lines always stay. A null text counts as one
    empty line. Repeated rows count as documents of their own.
    """

    @F.arrow_udf("array<bigint>")
    def keys_of(texts: pa.Array) -> pa.Array:
        keys, ends = array("q"), [0]
        for text in texts:
            keys.extend(set(line_keys(text.as_py())) - {0})
            ends.append(len(keys))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(keys, np.int64)))

    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    keys = docs.select("doc_id", keys_of(whole_text()).alias("keys"), batch.alias("batch"))
    keys = materialize(keys, "line-keys", partition_by="batch")
    runs = LineRuns(min_documents)
    for number in range(batches):
        runs.add(keys.where(F.col("batch") == number).select(F.explode("keys").alias("key")))
    found = keys.select("doc_id", F.explode("keys").alias("key")).join(runs.common(), "key", "left_semi")
    found = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_common"))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def rewrite(texts: pa.Array, common: pa.Array) -> pa.Array:
        # The batch's texts are written to one buffer, so that they exist once.
        left, ends, n_lines, n_dropped = bytearray(), [0], [], []
        for text, gone in zip(texts, common):
            text, dropped = text.as_py(), 0
            n_lines.append(text.count("\n") + 1)
            if gone.is_valid:
                gone = set(gone.as_py())
                kept = [line for line, key in zip(text.split("\n"), line_keys(text)) if key not in gone]
                text, dropped = "\n".join(kept), n_lines[-1] - len(kept)
            left += text.encode()
            ends.append(len(left))
            n_dropped.append(dropped)
        offsets = pa.py_buffer(np.array(ends, np.int32))
        return pa.StructArray.from_arrays(
            [
                pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(left)),
                pa.array(n_lines, pa.int64()),
                pa.array(n_dropped, pa.int64()),
            ],
            ["text", "n_lines", "n_dropped"],
        )

    docs = without(docs, "n_lines", "n_dropped", "_id", "_common", "_new")
    out = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    out = out.withColumn("_new", rewrite(whole_text(), F.col("_common")))
    return out.withColumn("text", F.col("_new.text")).select(
        *docs.columns, F.col("_new.n_lines").alias("n_lines"), F.col("_new.n_dropped").alias("n_dropped")
    )


def common_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that ten or more share: doc_id,
    n_lines, n_dropped and the digest of what is left."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def line_dedup_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: documents without common lines; none is removed."""
    out = drop_common_lines(docs.select(*DOCUMENT_COLUMNS))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)
