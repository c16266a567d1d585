"""ISO-8601 parsing against the standard library on the accepted grammar."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidetable.functions.isotime import parse_iso8601

TEXTS = [
    "2025", "2025-01", "2025-01-15", "20250115", "2025-W03", "2025-W03-3", "2025W033",
    "2025-01-15T10", "2025-01-15T10:30", "2025-01-15T1030", "2025-01-15T103000",
    "2025-01-15T10:30:00.1", "2025-01-15T10:30:00.1234567", "2025-01-15T10:30:00,5",
    "2025-01-15T10:30:00Z", "2025-01-15T10:30Z", "2025-01-15T10:30:00+05", "2025-01-15T10:30:00+0530",
    "2025-01-15T10:30:00+05:30:15", "2025-01-15 10:30:00", "2025-01-15T24:00:00", "2025-02-30",
    "2025-01-15T10:30:00z", "20250115T103000Z", " 2025-01-15", "2026-W53-1", "2025-W53-1",
    "2025-01-15T10:30:60", "2025-01-15T10:30:00+24:00", "2025-01-15T10:30:00+23:59", "2025-1-5",
    "2025-W00-1", "2025-W03-8", "2025-01-15T10:30:00+5:30", "0000-01-01", "2024-02-29T00:00:00",
    "2023-02-29", "2026-11-15T23:30:00-05:00", "not-a-time", "11/05/2026 10:00", "",
]


def _python(text):
    if not re.fullmatch(r"\d{4}(-\d{2}-\d{2}|\d{4}|-?W\d{2}(-?[1-7])?)([T ].*)?", text):
        return None
    try:
        d = datetime.fromisoformat(text)
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def test_matches_standard_library(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_iso8601(F.col("t")).alias("ts")).collect()}
    for t in TEXTS:
        assert got[t] == _python(t), t
