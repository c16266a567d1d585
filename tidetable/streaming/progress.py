"""What a stream's checkpoint says about it."""

from __future__ import annotations

from pyspark.sql import SparkSession


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps over restarts from the same checkpoint.

    Batches are committed under this id. A stream with a new checkpoint, such
    as that of another consumer group, counts its batches from 0 again, and
    none of them is taken for one that another stream has committed.
    """
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
