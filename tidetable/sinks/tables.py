"""Writers for the tables this library owns.

The watch history table is Parquet, zstd compressed. Each append is a folder
of its own, partitioned by the UTC ``event_day`` of each row's event time, and
never changes again. Compaction and repairs put new files beside it, with a
list of those that they replace; :func:`read_history` reads what counts now.
Quarantine and feed outputs are append-only folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable import schemas
from tidetable.sinks.commits import ATTEMPTS, COMMIT, move_into_place, write_once

# Where a history table keeps files that replace others, and the list of those.
REWRITTEN = "_rewritten"
REPLACED = "_replaced"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked of the Hadoop file system directly
    (one metadata call, not a listing of the table's files)."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath))


def create_history_table(spark: SparkSession, path: str) -> str:
    """Create an empty watch history table at ``path`` unless one exists.

    Safe to repeat: an existing table, with its rows, is left alone.
    """
    if not folder_exists(spark, path):
        empty = spark.createDataFrame([], schemas.WATCH_ROW)
        empty.write.mode("append").partitionBy("event_day").parquet(path)
    return path


def history_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, event_day) of the files that hold the table's rows now.

    This lists files and reads none of the history's rows."""
    rewritten = f"{path}/{REWRITTEN}"
    changed = folder_exists(spark, rewritten)
    roots = [path, rewritten] if changed else [path]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(roots)
    day = F.regexp_extract("path", r"/event_day=(\d{4}-\d\d-\d\d)/", 1)
    files = files.select("path", "length", F.try_to_date(day).alias("event_day"))
    if changed:
        replaced = spark.read.schema("path string").parquet(f"{rewritten}/*/{REPLACED}")
        files = files.join(replaced, "path", "left_anti")
    return files


def read_files(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    """Rows of some files or folders of the history table at ``path``."""
    found = spark.createDataFrame([], schemas.WATCH_ROW)
    for base in (path, f"{path}/{REWRITTEN}"):
        own = [f for f in files if (f"/{REWRITTEN}/" in f) == (base != path)]
        if own:
            rows = spark.read.schema(schemas.WATCH_ROW).option("basePath", base).parquet(*own)
            found = found.unionByName(rows.select(*schemas.WATCH_COLUMNS))
    return found


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a watch history table, with its declared schema.

    Once files were replaced, the live ones are chosen first and only those
    are read; their names pass through the driver, as they do in any scan."""
    path = path.rstrip("/")
    if not folder_exists(spark, f"{path}/{REWRITTEN}"):
        return spark.read.schema(schemas.WATCH_ROW).parquet(path).select(*schemas.WATCH_COLUMNS)
    return read_files(spark, path, [r["path"] for r in history_files(spark, path).select("path").collect()])


def replace_files(spark: SparkSession, path: str, files: DataFrame, rewrite: Callable[[DataFrame], DataFrame], check: Callable[[DataFrame, DataFrame], bool]) -> None:
    """Replace some live ``files`` of the history table by what ``rewrite``
    makes of their rows, in one step.

    The list of files is written first and then followed, so rows appended
    meanwhile stay as they are. ``check`` compares the rows before and after
    the rewrite; unless it agrees, nothing changes. Only one such run may work
    on a table at a time. No existing file is touched: replaced ones can be
    removed by the table's owner once no reader uses them.
    """
    name = uuid.uuid4().hex
    hidden = f"{path}/{ATTEMPTS}/{name}"
    files.select("path").write.parquet(f"{hidden}/{REPLACED}")
    listed = [r["path"] for r in spark.read.schema("path string").parquet(f"{hidden}/{REPLACED}").collect()]
    before = read_files(spark, path, listed)
    writer = rewrite(before).select(*schemas.WATCH_COLUMNS).sortWithinPartitions("event_day").write
    writer.mode("append").option("compression", "zstd").partitionBy("event_day").parquet(hidden)
    if not check(before, spark.read.schema(schemas.WATCH_ROW).parquet(hidden)):
        raise RuntimeError("the rewritten rows differ from the listed files; nothing was replaced")
    move_into_place(spark, hidden, f"{path}/{REWRITTEN}/{COMMIT}={name}")


def append_history(spark: SparkSession, rows: DataFrame, path: str, batch: tuple[str, int] | None = None) -> None:
    """Append history rows to the existing table at ``path``, in one commit
    (see :func:`tidetable.sinks.commits.write_once` for ``batch``).

    Fails when the table is missing, so a job can never create a table with
    the wrong layout by accident. Rows are rebalanced by day first: adaptive
    execution cuts a big day into tasks of the advisory size and packs
    small days together, so files come out near the target size however
    skewed the days are. Each task then sorts its rows by day and writes one
    zstd file per day it holds, never keeping more than one file open.
    """
    if not folder_exists(spark, path):
        raise FileNotFoundError(f"watch history table not found: {path}")
    rows = rows.select(*schemas.WATCH_COLUMNS)
    if spark.conf.get("spark.sql.adaptive.enabled", "true") == "true":
        # Without adaptive execution a rebalance is a plain hash on the day,
        # which would send a whole day to one task; then keep the input split.
        rows = rows.hint("rebalance", "event_day")
    writer = rows.sortWithinPartitions("event_day").write.option("compression", "zstd").partitionBy("event_day")
    write_once(spark, path, writer.parquet, batch)


def append_rejects(rows: DataFrame, path: str, batch: tuple[str, int] | None = None) -> None:
    """Append quarantine rows (partition, offset, reason, value), in one
    commit."""
    writer = rows.select("partition", "offset", "reason", "value").write.option("compression", "zstd")
    write_once(rows.sparkSession, path, writer.parquet, batch)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a quarantine; none if nothing was ever rejected."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schemas.REJECT)
    return spark.read.schema(schemas.REJECT).parquet(path).select(*schemas.REJECT.names)
