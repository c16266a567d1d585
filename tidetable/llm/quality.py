"""Text quality from a factorisation machine.

A document is a sparse vector of features: its distinct words, hashed, the
structure of its text in steps (capitals, symbols, digits, word length,
repetition, line breaks) and its length. The machine scores it with a
weight for each feature and a low-rank weight for each pair of features.
The pairs cost no more than the features: for each of the few dimensions,
the sum over all pairs is half the squared sum less the sum of squares.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.llm.support import DOCUMENT_COLUMNS, hashed_sample, read_table, whole_text

WORD_FEATURES = 1 << 14
STEPS = 12
STATISTICS = 8
FEATURES = WORD_FEATURES + STEPS * STATISTICS
RANK = 6
# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 6_000
EPOCHS = 6
KEEP_FROM = 0.7

_KINDS = np.zeros((256, 5), np.int64)  # letters, capitals, digits, white space, symbols
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = 1
_KINDS[65:91, 1] = 1
_KINDS[48:58, 2] = 1
_KINDS[[32, *range(9, 14)], 3] = 1
_KINDS[_KINDS.sum(axis=1) == 0, 4] = 1


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features. Words weigh as much together
    as one statistic, however many there are."""
    raw = text.encode()
    words = raw.split()
    distinct = set(words)
    hashed = {zlib.crc32(w) % WORD_FEATURES for w in distinct}
    letters, capitals, digits, blank, symbols = (np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS).tolist()
    inked, lines = max(1, len(raw) - blank), raw.count(b"\n")
    shares = (
        capitals / max(1, letters),
        digits / inked,
        symbols / inked,
        min(1.0, (inked / max(1, len(words))) / 24),
        len(distinct) / max(1, len(words)),
        min(1.0, 8 * lines / max(1, len(words))),
        letters / inked,
        min(1.0, len(raw).bit_length() / 20),
    )
    steps = [WORD_FEATURES + i * STEPS + min(STEPS - 1, int(s * STEPS)) for i, s in enumerate(shares)]
    index = np.fromiter((*hashed, *steps), np.int32)
    value = np.full(len(index), 1 / np.sqrt(max(1, len(hashed))), np.float32)
    value[len(hashed) :] = 1 / np.sqrt(STATISTICS)
    return index, value


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one for each feature
    factors: np.ndarray  # RANK for each feature

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        rows = self.factors[index] * value[:, None]
        total = rows.sum(axis=0)
        return float(self.bias + self.weights[index] @ value + 0.5 * (total @ total - (rows * rows).sum()))

    def score(self, text: str) -> float:
        """The probability that the text is good, 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text)), -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = 0.3) -> FactorisationMachine:
    """Fit by stochastic gradient steps on the logistic loss, with a step
    size of its own for each feature. Without rows, every score is 0.5."""
    draw = np.random.default_rng(0)
    model = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), draw.normal(0, 0.05, (FEATURES, RANK)).astype(np.float32))
    seen_w, seen_f = np.full(FEATURES, 0.1, np.float32), np.full(FEATURES, 0.1, np.float32)
    seen_b = 0.1
    for _ in range(epochs):
        for k in draw.permutation(len(rows)).tolist():
            index, value, label = rows[k]
            error = 1 / (1 + np.exp(-np.clip(model.margin(index, value), -30, 30))) - label
            factors = model.factors[index]
            total = value @ factors
            slope = error * (value[:, None] * total - factors * (value * value)[:, None])
            seen_b += error * error
            seen_w[index] += (error * value) ** 2
            seen_f[index] += (slope * slope).mean(axis=1)
            model.bias -= rate * error / np.sqrt(seen_b)
            model.weights[index] -= rate * error * value / np.sqrt(seen_w[index])
            model.factors[index] -= 0.2 * rate * slope / np.sqrt(seen_f[index])[:, None]
    return model


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A quarter of the documents, whose labels are never learnt."""
    text = F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model on ``labels`` (doc_id, quality) of ``docs``, held-out
    documents left aside. At most ``training_rows`` labels are used, those
    whose doc_id has the smallest hashes; that bounds what the join
    broadcasts and what the fit holds in memory."""
    labelled = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    chosen = hashed_sample(labelled.select("doc_id", "quality"), "doc_id", training_rows)

    @F.arrow_udf("struct<index: array<int>, value: array<float>>")
    def extract(texts: pa.Array) -> pa.Array:
        found = [features(t) for t in texts.to_pylist()]
        return pa.array([{"index": i, "value": v} for i, v in found], pa.struct({"index": pa.list_(pa.int32()), "value": pa.list_(pa.float32())}))

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.select("doc_id", "quality", extract(whole_text()).alias("x")).toArrow().sort_by([("doc_id", "ascending")])
    return fit([
        (x["index"].values.to_numpy(), x["value"].values.to_numpy(), y)
        for x, y in zip(found["x"], found["quality"].to_pylist())
    ])


def score_column(text: Column, model: FactorisationMachine) -> Column:
    """The quality of each text, 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())

    return scores(text)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality: doc_id, held_out, score, and predicted (1
    from 0.7 on, else 0)."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score_column(whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def quality_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: documents that score below 0.7 go. Each row is judged
    by its own text, a null one as empty; repeated rows go or stay together.
    An empty table gives no rows."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train(docs, read_table(spark, tables, "labels"))
    return docs.where(score_column(whole_text(), model) >= KEEP_FROM)
