"""The corpus pipeline: from raw documents to tokens for training.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.llm.byte_bpe import encode_stage
from tidetable.llm.line_dedup import line_dedup_stage
from tidetable.llm.quality import quality_stage
from tidetable.llm.simhash import near_duplicate_stage
from tidetable.llm.source_mix import source_mix_stage
from tidetable.llm.support import materialize, read_table

STAGES = [
    ("quality", quality_stage),
    ("line_dedup", line_dedup_stage),
    ("near_duplicates", near_duplicate_stage),
    ("source_mix", source_mix_stage),
    ("byte_bpe", encode_stage),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``: the chosen documents,
    as often as the mix takes them, with their token ids."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"stage-{name}")
    return docs
