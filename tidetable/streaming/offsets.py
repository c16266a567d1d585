"""The offsets a stream has taken, as merged ranges per topic partition.

A landing folder can hold a record twice, in files that arrive far apart.
What was taken is kept as ranges, so the state grows with the gaps of the
topic and hardly with its records, and nothing ever has to be forgotten.

Ranges end at the borders of fixed blocks of offsets. Each block is then
sorted on its own, and a large batch of one topic partition is spread over
tasks.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidetable.sinks.commits import _fs_path
from tidetable.sinks.tables import folder_exists

RANGES = "partition int, start bigint, end bigint"
BLOCK_OFFSETS = 200_000


def _block(offset: Column) -> Column:
    return F.floor(offset / BLOCK_OFFSETS)


def _within_blocks(ranges: DataFrame) -> DataFrame:
    """``ranges`` cut at the borders of blocks, with their ``block``."""
    blocks = F.sequence(_block(F.col("start")), _block(F.col("end") - 1))
    cut = ranges.select("partition", "start", "end", F.explode(blocks).alias("block"))
    first = F.col("block") * BLOCK_OFFSETS
    return cut.select(
        "partition", "block", F.greatest("start", first).alias("start"), F.least("end", first + BLOCK_OFFSETS).alias("end")
    )


def in_order(batch: DataFrame, ranges: DataFrame) -> DataFrame:
    """The offsets of ``batch`` among the ``ranges``, each with the run of
    touching ranges it belongs to, and whether a range holds it already."""
    # Copies within the batch fall into one run, so none need be removed first.
    start = F.col("offset")
    keys = batch.select("partition", _block(start).alias("block"), start.alias("start"), (start + 1).alias("end"), F.lit(False).alias("known"))
    rows = _within_blocks(ranges).withColumn("known", F.lit(True)).unionByName(keys)
    order = Window.partitionBy("partition", "block").orderBy("start", F.desc("known"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "*",
        F.coalesce(F.max(F.when(F.col("known"), F.col("end"))).over(before) > F.col("start"), F.lit(False)).alias("held"),
        F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int").alias("opens"),
    ).withColumn("run", F.sum("opens").over(order))


def split_taken(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From :func:`in_order`, the offsets of the batch that were taken
    already (partition, offset), and the ranges with the whole batch added,
    none of them over the border of a block. ``end`` is the first offset that
    a range does not hold."""
    taken = rows.where(~F.col("known") & F.col("held")).select("partition", F.col("start").alias("offset")).distinct()
    merged = rows.groupBy("partition", "block", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return taken, merged.select("partition", "start", "end")


class TakenOffsets:
    """Ranges as they were after each micro-batch, in a folder of their own.

    A batch reads the state of the batch before it, also when it is run
    again, so that it always drops the same copies. States of this run that
    no batch can need any more are removed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.written: list[tuple[int, str]] = []
        self.rows: DataFrame | None = None

    def _before(self, batch_id: int) -> DataFrame:
        found = []
        if folder_exists(self.spark, self.folder):
            fs, path = _fs_path(self.spark, self.folder)
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                number = int(name.split("-")[0])
                if number < batch_id and folder_exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                    found.append((number, name))
        if not found:
            return self.spark.createDataFrame([], RANGES)
        return self.spark.read.schema(RANGES).parquet(f"{self.folder}/{max(found)[1]}")

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """``batch`` without the records that earlier batches took."""
        # Kept for both results, so that the batch is read and ordered once.
        rows = in_order(batch, self._before(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        if self.rows is not None:
            self.rows.unpersist()
        self.rows = rows
        taken, merged = split_taken(rows)
        name = f"{batch_id:012d}-{uuid.uuid4().hex}"
        merged.write.parquet(f"{self.folder}/{name}")
        self.written.append((batch_id, name))
        while self.written[0][0] < batch_id - 1:
            fs, path = _fs_path(self.spark, f"{self.folder}/{self.written.pop(0)[1]}")
            fs.delete(path, True)
        # Usually nothing arrives twice, and the records need not move.
        return batch if taken.isEmpty() else batch.join(taken, ["partition", "offset"], "left_anti")
