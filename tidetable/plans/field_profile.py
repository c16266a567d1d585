"""Which fields the topics' message bodies have, and of which JSON types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.functions import jsonvals as J
from tidetable.functions.fence import fence
from tidetable.runtime import apply_job_settings, run_folder
from tidetable.sources import tables as src
from tidetable.sources.topics import by_record

RECORD = ["topic", "partition", "offset"]


def field_profile(records: DataFrame) -> DataFrame:
    """Per topic, path of keys and JSON type: the number of distinct records
    with such a value, and when the first and last of them came.

    Objects are opened level by level, whatever their depth; lists are not
    entered. Each level keeps only the objects that the next one opens. Of a
    key repeated in one object, the last value counts. Bodies that are not a
    JSON object add nothing.
    """
    spark = records.sparkSession
    apply_job_settings(spark)
    root = run_folder(spark, "field-profile")
    records = by_record(records, "topic").groupBy(*RECORD).agg(F.first("value").alias("value"), F.min("timestamp").alias("timestamp"))
    parsed = records.withColumn("json", fence(J.parse_body(F.col("value")))).select("topic", "timestamp", J.whole_object(F.col("json"), F.col("value")).alias("object"))
    objects = parsed.where("object is not null").withColumn("path", F.array().cast("array<string>"))
    levels, depth = None, 0
    while True:
        members = objects.select("topic", "timestamp", "path", F.explode(F.try_variant_get("object", "$", "map<string,variant>")))
        kind = F.when(F.col("value").isNull(), "null").otherwise(J.json_type(F.col("value")))
        members = members.select(
            "topic", "timestamp", F.array_append("path", F.col("key")).alias("path"),
            fence(F.when(kind == "integer", "number").otherwise(kind)).alias("json_type"), "value",
        )
        found = members.select("topic", "path", "json_type", "timestamp", F.when(F.col("json_type") == "object", F.col("value")).alias("object"))
        path = f"{root}/level-{depth}"
        found.write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        if found.isEmpty():
            break
        level = found.groupBy("topic", "path", "json_type").agg(
            F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
        )
        levels = level if levels is None else levels.unionByName(level)
        objects, depth = found.where("json_type = 'object'"), depth + 1
    return levels if levels is not None else spark.createDataFrame([], "topic string, path array<string>, json_type string, records bigint, first_seen timestamp, last_seen timestamp")


def topic_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the watch and video messages with its JSON types."""
    return field_profile(src.watch_messages(spark, tables_dir).unionByName(src.video_messages(spark, tables_dir)))
