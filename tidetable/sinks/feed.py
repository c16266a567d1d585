"""The bulk action feed for the search index.

One action per changed video: ``index`` with the full document, or
``delete`` with every document field NULL. The feed is written as
newline-delimited JSON that keeps NULL fields, so a loader can replay it
into any search store; replaying it twice leaves the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidetable.schemas import DOCUMENT_COLUMNS, VIDEO_DOCUMENT

FEED = StructType(
    [StructField("index_name", StringType()), StructField("action", StringType())]
    + list(VIDEO_DOCUMENT.fields)
)


def index_feed(net_changes: DataFrame, index_name: str) -> DataFrame:
    """Feed rows from one net change per video (see ``last_change_per_video``)."""
    is_index = F.col("action") == "upsert"
    fields = [
        F.when(is_index, F.col(c)).alias(c) for c in DOCUMENT_COLUMNS if c != "video_id"
    ]
    return net_changes.select(
        F.lit(index_name).alias("index_name"),
        F.when(is_index, F.lit("index")).otherwise(F.lit("delete")).alias("action"),
        "video_id",
        *fields,
    )


def write_feed(feed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the feed as JSON lines, NULL fields kept, timestamps in ISO-8601
    UTC with microseconds."""
    feed.write.mode(mode).option("ignoreNullFields", "false").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).json(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a written feed back with its declared schema."""
    return (
        spark.read.schema(FEED)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def apply_feed(documents: DataFrame, feed: DataFrame) -> DataFrame:
    """Documents after replaying a feed: every id in the feed is replaced by
    its indexed document or removed. Idempotent."""
    untouched = documents.join(feed.select("video_id"), "video_id", "left_anti")
    indexed = feed.where(F.col("action") == "index").select(*DOCUMENT_COLUMNS)
    return untouched.select(*DOCUMENT_COLUMNS).unionByName(indexed)
