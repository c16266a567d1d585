"""What the text operations share: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.runtime import run_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and
    read it back, so that later steps neither repeat its work nor depend on
    the executors that did it."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column = "text") -> Column:
    """The text of a document; a missing one counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less its own columns of these names (in any case), which a
    step is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` of ``rows``, those whose ``key`` has the smallest
    hashes: the same ones on every run, spread evenly over the table."""
    return rows.orderBy(F.xxhash64(key), *rows.columns).limit(most)
