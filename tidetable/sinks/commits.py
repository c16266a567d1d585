"""Appends that appear in one step, and once, wherever a job dies.

A batch of rows is written to a hidden folder of its table first. Renaming
that folder is the commit: readers see all of the batch or nothing, and a
batch that is run again finds its folder and writes nothing. What a dead job
left stays hidden, since Spark's readers skip folders that start with ``_``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

ATTEMPTS = "_attempts"
# Partition column that the folders of batches add to a table.
COMMIT = "commit"


def _fs_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def move_into_place(spark: SparkSession, hidden: str, folder: str) -> None:
    fs, source = _fs_path(spark, hidden)
    target = _fs_path(spark, folder)[1]
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {hidden} to {folder}")


def write_folder(spark: SparkSession, folder: str, write: Callable[[str], None]) -> None:
    """Have ``write`` fill ``folder``, in one step, unless it exists."""
    fs, path = _fs_path(spark, folder)
    if fs.exists(path):
        return
    table, name = folder.rsplit("/", 1)
    hidden = f"{table}/{ATTEMPTS}/{uuid.uuid4().hex}"
    write(hidden)
    move_into_place(spark, hidden, f"{table}/{name}")


def write_once(
    spark: SparkSession, output_path: str, write: Callable[[str], None], batch: tuple[str, int] | None = None
) -> None:
    """Add what ``write`` puts into the folder it is given to the table at
    ``output_path``, once for each ``batch`` (name of its stream, batch id).
    Without ``batch`` every call is a batch of its own."""
    name = "{}-{}".format(*(batch or ("append", uuid.uuid4().hex)))
    write_folder(spark, f"{output_path.rstrip('/')}/{COMMIT}={name}", write)
