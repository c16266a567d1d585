"""Conversations from messages that quote each other.

Quoted lines start with ``>``, once for each level. Lines of one level that
follow each other form a passage. A passage, without marks, white space and
case, is hashed, and the same is done with what each message says itself, so
that an equality join leads from a quotation to the message it was taken
from. A message answers the one that it quotes at the lowest level; answers
of answers make a conversation, in which quotations are no longer needed.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidetable.llm.support import materialize, without

MARKS = r"^(?:[ \t]{0,3}>)+"
# Ranges of message ids in which a repeated passage is looked up side by side.
RANGES = 1_000


def own_text(text: Column) -> Column:
    """A message without its quoted lines and the blank lines around them."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: ~line.rlike(MARKS))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def passages(messages: DataFrame) -> DataFrame:
    """message_id, level (0: its own words) and ``key``, the hash of each
    passage. Blank lines end a passage."""
    lines = messages.select("message_id", "text").distinct().select("message_id", F.xxhash64("text").alias("part"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    marks = F.regexp_extract("line", MARKS, 0)
    words = F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", MARKS, ""), r"\s+", " ")))
    lines = lines.select("message_id", "part", "at", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), words.alias("words"))
    order = Window.partitionBy("message_id", "part").orderBy("at")
    breaks = (F.col("level") != F.lag("level", 1, -1).over(order)) | (F.col("words") == "")
    lines = lines.withColumn("breaks", breaks.cast("int")).withColumn("run", F.sum("breaks").over(order))
    lines = lines.where("words <> ''").groupBy("message_id", "part", "level", "run")
    said = lines.agg(F.array_sort(F.collect_list(F.struct("at", "words"))).alias("lines"))
    return said.select("message_id", "level", F.xxhash64(F.array_join("lines.words", " ")).alias("key")).distinct()


def quoted_messages(found: DataFrame) -> DataFrame:
    """message_id, level and ``original``: for each quoted passage, the
    latest earlier message that says it.

    A passage may be said and quoted by very many messages. They are looked
    up within ranges of message ids, and a range learns the latest message of
    the ranges before it from one row for each range.
    """
    ends = found.agg(F.min("message_id"), F.max("message_id")).first()
    low, width = ends[0] or 0, ((ends[1] or 0) - (ends[0] or 0)) // RANGES + 1
    found = found.withColumn("range", F.floor((F.col("message_id") - low) / width))
    said = F.when(F.col("level") == 0, F.col("message_id"))
    # A message's own words sort behind its quotations, so it never quotes itself.
    order = Window.partitionBy("key", "range").orderBy("message_id", F.desc("level"))
    found = found.withColumn("here", F.max(said).over(order))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = found.groupBy("key", "range").agg(F.max(said).alias("last")).select("key", "range", F.max("last").over(before).alias("before"))
    quoted = found.where("level > 0").join(ranges, ["key", "range"])
    return quoted.select("message_id", "level", F.coalesce("here", "before").alias("original")).where("original is not null")


def conversations(messages: DataFrame) -> DataFrame:
    """``messages`` (message_id, growing with time, and text) as
    conversations: conversation_id (its first message), depth (answers
    between that and the message), message_id, parent_id and text without
    quotations. Sorting by conversation_id, depth and message_id gives the
    order of replies.

    A message whose quotations lead nowhere opens a conversation. Every row
    stays: rows that share a message_id are parts of one message, a null
    text counts as empty, and rows without message_id stand alone with a
    null conversation.
    """
    messages = without(messages, "conversation_id", "depth", "parent_id")
    messages = messages.select("message_id", F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(passages(messages.where("message_id is not null")), "passages")
    best = F.max(F.struct(-F.col("level"), F.col("original")))
    parents = quoted_messages(found).groupBy("message_id").agg(best["original"].alias("parent_id"))
    up = parents.select("message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    while True:
        # Each round doubles the number of answers that lie between a message and its top.
        up = materialize(up, "answers")
        further = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        if not up.join(further, "top", "left_semi").take(1):
            break
        up = up.join(further, "top", "left").select(
            "message_id", "parent_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
    return messages.join(up, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id",
        "parent_id",
        own_text(F.col("text")).alias("text"),
    )
