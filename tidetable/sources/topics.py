"""Topic sources: landed record folders or Kafka, as streams.

Both give the same columns (``key, value, topic, partition, offset,
timestamp``) so every transform downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.schemas import TOPIC_RECORD


def stream_landed(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landing folder of Parquet record files as they appear.

    ``max_files_per_trigger`` caps the input of one micro-batch; progress is
    kept by the query's checkpoint, so a restart resumes after the last
    committed file.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream a Kafka topic from its earliest offset when no progress is saved.

    ``max_offsets_per_trigger`` caps the records of one micro-batch. Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def by_record(records: DataFrame, *more_keys: str) -> DataFrame:
    """Records dealt out by their key (partition and offset), before they are
    decoded.

    That spreads the decoding evenly, whatever the sizes of the landed files,
    and brings copies of a record together, so that removing them needs no
    shuffle after it. The session's number of shuffle partitions is kept as
    it is, since decoding costs more than its bytes suggest.
    """
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(parts, *more_keys, "partition", "offset")
