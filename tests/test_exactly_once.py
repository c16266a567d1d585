"""Appends, offsets and change logs when jobs die, repeat or meet odd input."""

from __future__ import annotations

from datetime import datetime

import pytest
from compare import assert_same, spark_rows
from pyspark.sql.functions import spark_partition_id

from tidetable.operators.video import classify_video
from tidetable.operators.watch import classify_watch
from tidetable.schemas import DOCUMENT_COLUMNS, TOPIC_RECORD, VIDEO_DOCUMENT
from tidetable.sinks import commits
from tidetable.sinks.tables import read_rejects
from tidetable.streaming import sync_stream
from tidetable.streaming.offsets import RANGES, in_order, split_taken

CLOCK = "2026-12-01T00:00:00Z"


def records(spark, bodies):
    """Made-up topic records, some of them broken on purpose."""
    rows = [(None, b if isinstance(b, bytes) else b.encode(), "t", 0, i, datetime(2026, 11, 1, 0, 0, i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.mark.parametrize("dies_in", ["write", "rename"])
def test_a_batch_is_added_once_wherever_the_job_dies(spark, tmp_path, monkeypatch, dies_in):
    table, batch = str(tmp_path / "table"), ("test", 7)
    rows = spark.range(40).repartition(4)

    def write(path):
        rows.write.parquet(path)
        if dies_in == "write":
            raise InterruptedError

    def die(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        if dies_in == "rename":
            patched.setattr(commits, "move_into_place", die)
        commits.write_once(spark, table, write, batch)
    assert spark.read.schema("id bigint").parquet(table).count() == 0  # nothing of the batch is visible
    for _ in range(2):
        commits.write_once(spark, table, rows.write.parquet, batch)
        assert_same(spark_rows(spark.read.parquet(table), ["id"]), spark_rows(rows))


def test_offsets_are_kept_as_ranges(spark):
    known = spark.createDataFrame([(0, 0, 5), (0, 8, 10), (1, 3, 4)], RANGES)
    batch = spark.createDataFrame([(0, 4), (0, 5), (0, 6), (0, 6), (0, 7), (0, 12), (1, 2), (2, 0)], "partition int, offset bigint")
    taken, merged = split_taken(in_order(batch, known))
    assert sorted(map(tuple, taken.collect())) == [(0, 4)]
    assert sorted(map(tuple, merged.collect())) == [(0, 0, 10), (0, 12, 13), (1, 2, 4), (2, 0, 1)]


def test_offsets_move_between_tasks_once(spark, capsys):
    known = spark.createDataFrame([(0, 0, 5)], RANGES)
    batch = spark.createDataFrame([(0, 4), (0, 4), (0, 6), (0, 6)], "partition int, offset bigint")
    rows = in_order(batch, known)
    rows.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    taken, merged = split_taken(rows)
    assert [tuple(r) for r in taken.collect()] == [(0, 4)]
    assert sorted(map(tuple, merged.collect())) == [(0, 0, 5), (0, 6, 7)]


def test_offsets_of_one_partition_are_spread_over_tasks(spark):
    known = spark.createDataFrame([(0, 150_000, 1_000_001)], RANGES)
    offsets = [*range(0, 4_000_000, 50_000), 199_999, 1_000_001]
    batch = spark.createDataFrame([(0, i) for i in offsets], "partition int, offset bigint")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        taken, merged = split_taken(in_order(batch, known))
        assert sorted(r["offset"] for r in taken.collect()) == sorted(i for i in offsets if 150_000 <= i <= 1_000_000)
        found = merged.withColumn("task", spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalesce)
    assert len({r["task"] for r in found}) > 1
    assert sum(r["end"] - r["start"] for r in found) == 850_001 + sum(not 150_000 <= i <= 1_000_000 for i in offsets)
    assert split_taken(in_order(batch, merged))[0].count() == len(offsets)


def test_no_rejects_gives_an_empty_quarantine(spark, tmp_path):
    assert read_rejects(spark, str(tmp_path / "missing")).count() == 0


def test_text_after_the_body_is_malformed(spark):
    good = '{"version":"1.0","timestamp":"2026-11-01T00:00:00Z","payload":{"video_id":"v","user_id":"u"}}'
    bodies = [good, good + " ", good + " junk}", good + good, good + ",{}", good + "]", good + "\u0085", good.replace("00Z", "00Z\\n")]
    found = {r["offset"]: r["outcome"] for r in classify_watch(records(spark, bodies), CLOCK).collect()}
    assert found == {0: "accepted", 1: "accepted", **dict.fromkeys(range(2, 7), "malformed"), 7: "bad_timestamp"}


def test_long_integer_ids(spark):
    bodies = ['{"type":"video.deleted","payload":{"id":%s}}' % x for x in ("99999999999999999999", "12", "-12", "1.0", "1.5")]
    found = [(r["video_id"], r["reason"]) for r in classify_video(records(spark, bodies), CLOCK).orderBy("offset").collect()]
    assert found[:3] == [("99999999999999999999", None), ("12", None), ("-12", None)]
    assert [reason for _, reason in found[3:]] == ["bad_type", "bad_type"]


def test_folding_the_log_keeps_deletes(spark, tmp_path):
    change = '{"type":"video.%s","payload":{"id":"v","title":"%s"}}'
    late, kept, gone = records(spark, [change % ("created", "late"), change.replace('"v"', '"w"') % ("created", "kept"), change % ("deleted", "")]).collect()
    log, feed, quarantine = (str(tmp_path / n) for n in ("log", "feed", "q"))
    base = spark.createDataFrame([], VIDEO_DOCUMENT)
    for batch_id, rows in enumerate([[kept, gone], [late]]):
        sync_stream.sync_batch(spark, spark.createDataFrame(rows, TOPIC_RECORD), batch_id, log, feed, quarantine, CLOCK)
        sync_stream.fold_changelog(spark, log)
    now = sync_stream.current_documents(spark, base, log).select(*DOCUMENT_COLUMNS).collect()
    assert [(r["video_id"], r["title"]) for r in now] == [("w", "kept")]
