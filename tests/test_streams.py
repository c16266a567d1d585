"""Streams equal their batch jobs whatever the micro-batch split, and a
replayed micro-batch changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import assert_same, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from tidetable.plans.ingest import ingest_watch
from tidetable.plans.video_jobs import routed_records, synced_documents
from tidetable.schemas import DOCUMENT_COLUMNS, TOPIC_RECORD, VIDEO_DOCUMENT, WATCH_COLUMNS
from tidetable.sinks.tables import create_history_table, read_history, read_rejects
from tidetable.sources.topics import stream_landed
from tidetable.streaming import rollups
from tidetable.streaming.ingest_stream import start_watch_ingest
from tidetable.streaming.sync_stream import current_documents, start_video_sync
from tidetable.plans.history_jobs import sessionize

CLOCK = "2026-12-01T00:00:00Z"


def _land(spark, table, folder, files=3, first=None):
    """Write ``table`` as ``files`` files (each record also copied into the
    next file, so every record lands twice in different micro-batches)."""
    rows = spark.read.schema(TOPIC_RECORD).parquet(table)
    share = F.pmod(F.col("offset"), F.lit(files))
    for i in range(files) if first is None else first:
        part = rows.where((share == i) | (share == (i + files - 1) % files))
        part.coalesce(1).write.parquet(f"{folder}/f{i}")


def _drain(query):
    query.awaitTermination()
    failure = query.exception()
    query.stop()
    assert failure is None, failure


def _forget_last_commit(ckpt):
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_watch_stream_equals_batch_and_survives_replay(spark):
    table = f"{data_dir('sf0.001')}/watch_messages.parquet"
    work = tempfile.mkdtemp(prefix="watch-stream-")
    landing, history, quarantine, ckpt = (f"{work}/{n}" for n in ("landing", "history", "q", "ckpt"))
    create_history_table(spark, history)
    _land(spark, table, landing, first=[0, 1])
    reader = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    _drain(start_watch_ingest(spark, reader.parquet(landing), history, quarantine, ckpt, CLOCK))
    _forget_last_commit(ckpt)  # as if the job died after its writes
    _land(spark, table, landing, first=[2])
    _drain(start_watch_ingest(spark, reader.parquet(landing), history, quarantine, ckpt, CLOCK))

    batch_history, batch_q = f"{work}/bh", f"{work}/bq"
    create_history_table(spark, batch_history)
    ingest_watch(spark, spark.read.schema(TOPIC_RECORD).parquet(table), batch_history, batch_q, CLOCK)
    assert_same(spark_rows(read_history(spark, history), WATCH_COLUMNS),
                spark_rows(read_history(spark, batch_history), WATCH_COLUMNS), "history")
    assert_same(spark_rows(read_rejects(spark, quarantine)), spark_rows(read_rejects(spark, batch_q)), "quarantine")

    # Rollups fed by the stream's table equal the batch computation.
    partials = f"{work}/sessions"
    _drain(rollups.start_rollup_stream(spark, history, partials, f"{work}/rckpt", rollups.session_fragments,
                                       max_files_per_trigger=3))
    merged = rollups.merge_session_fragments(rollups.read_partials(spark, partials, rollups.session_fragments))
    direct = sessionize(read_history(spark, batch_history))
    assert_same(spark_rows(merged), spark_rows(direct, merged.columns), "sessions")


def test_video_stream_equals_batch_and_survives_replay(spark):
    d = data_dir("sf0.001")
    table = f"{d}/video_messages.parquet"
    work = tempfile.mkdtemp(prefix="video-stream-")
    landing, log, feed, quarantine, ckpt = (f"{work}/{n}" for n in ("landing", "log", "feed", "q", "ckpt"))
    base = spark.read.schema(VIDEO_DOCUMENT).parquet(f"{d}/video_documents.parquet")
    _land(spark, table, landing, first=[2, 0])
    reader = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    _drain(start_video_sync(spark, reader.parquet(landing), log, feed, quarantine, ckpt, CLOCK))
    _forget_last_commit(ckpt)
    _land(spark, table, landing, first=[1])
    _drain(start_video_sync(spark, reader.parquet(landing), log, feed, quarantine, ckpt, CLOCK))
    streamed = current_documents(spark, base, log)
    batch = synced_documents(base, routed_records(spark.read.schema(TOPIC_RECORD).parquet(table), CLOCK))
    assert_same(spark_rows(streamed, DOCUMENT_COLUMNS), spark_rows(batch, DOCUMENT_COLUMNS), "documents")
    skipped = routed_records(spark.read.schema(TOPIC_RECORD).parquet(table), CLOCK).where("action = 'skip'")
    assert_same(spark_rows(read_rejects(spark, quarantine)),
                spark_rows(skipped.select("partition", "offset", "reason", "value")), "quarantine")


def test_landed_stream_reader(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="landed-")
    _land(spark, f"{d}/watch_messages.parquet", f"{work}/in")
    assert stream_landed(spark, f"{work}/in/f0", max_files_per_trigger=1).isStreaming


@pytest.mark.parametrize("seed", [1, 2])
def test_video_batches_in_any_order_and_replayed(spark, seed):
    """Random splits applied out of order, one of them twice, give the same
    documents as the whole change log at once."""
    import random

    from tidetable.streaming.sync_stream import sync_batch

    d = data_dir("sf0.01")
    rnd = random.Random(seed)
    parts = rnd.randint(2, 5)
    records = spark.read.schema(TOPIC_RECORD).parquet(f"{d}/video_messages.parquet").withColumn(
        "_part", F.pmod(F.xxhash64("offset", F.lit(seed)), F.lit(parts))
    )
    work = tempfile.mkdtemp(prefix="video-order-")
    order = list(range(parts))
    rnd.shuffle(order)
    order.append(order[0])
    for batch_id in order:
        batch = records.where(F.col("_part") == batch_id).drop("_part")
        sync_batch(spark, batch, batch_id, f"{work}/log", f"{work}/feed", f"{work}/q", CLOCK)
    base = spark.read.schema(VIDEO_DOCUMENT).parquet(f"{d}/video_documents.parquet")
    whole = synced_documents(base, routed_records(records.drop("_part"), CLOCK))
    assert_same(spark_rows(current_documents(spark, base, f"{work}/log"), DOCUMENT_COLUMNS),
                spark_rows(whole, DOCUMENT_COLUMNS), f"seed {seed}")


def test_watch_batches_replayed_are_no_ops(spark):
    """Batches split on the record key, one of them applied twice under the
    same batch id, append exactly the rows of a single ingestion."""
    d = data_dir("sf0.01")
    records = spark.read.schema(TOPIC_RECORD).parquet(f"{d}/watch_messages.parquet").withColumn(
        "_part", F.pmod(F.xxhash64("partition", "offset"), F.lit(3))
    )
    work = tempfile.mkdtemp(prefix="watch-replay-")
    history = create_history_table(spark, f"{work}/h")
    for batch_id in [2, 0, 1, 0]:
        batch = records.where(F.col("_part") == batch_id).drop("_part")
        ingest_watch(spark, batch, history, f"{work}/q", CLOCK, batch=("test", batch_id))
    whole = create_history_table(spark, f"{work}/w")
    ingest_watch(spark, records.drop("_part"), whole, f"{work}/wq", CLOCK)
    assert_same(spark_rows(read_history(spark, history), WATCH_COLUMNS),
                spark_rows(read_history(spark, whole), WATCH_COLUMNS), "history")
    assert_same(spark_rows(read_rejects(spark, f"{work}/q")), spark_rows(read_rejects(spark, f"{work}/wq")), "quarantine")


def test_streams_with_their_own_progress_share_a_table(spark, tmp_path):
    """Each of two consumer groups adds every record, and none twice."""
    table, history, quarantine = f"{data_dir('sf0.001')}/watch_messages.parquet", str(tmp_path / "h"), str(tmp_path / "q")
    landing = str(tmp_path / "landing")
    _land(spark, table, landing)
    create_history_table(spark, history)
    reader = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    for group in ("one", "two", "two"):
        _drain(start_watch_ingest(spark, reader.parquet(landing), history, quarantine, str(tmp_path / group), CLOCK))
        _forget_last_commit(str(tmp_path / group))
    alone = create_history_table(spark, str(tmp_path / "alone"))
    ingest_watch(spark, spark.read.schema(TOPIC_RECORD).parquet(table), alone, str(tmp_path / "aq"), CLOCK)
    once = spark_rows(read_history(spark, alone))
    assert_same(spark_rows(read_history(spark, history)), once + once)
