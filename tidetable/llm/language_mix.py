"""The languages of a document and their shares.

A document is taken as a mixture: each of its letter trigrams was drawn from
one of the learned languages. Expectation-maximisation estimates the shares
from the likelihoods of the trigrams. Languages enter one at a time, and one
more is kept only if it raises the log-likelihood by more than a penalty
that grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.llm.support import hashed_sample, read_table, whole_text

FEATURES = 1 << 15
# Labelled documents that the language profiles are counted on, at most.
TRAINING_ROWS = 8_000
# Trigrams overlap, so each says less than a free observation would.
PENALTY = 4.0
STEPS = 40
NONE = "und"

_LETTERS = np.full(256, 32, np.uint32)  # A-Z as a-z, other ASCII characters as a blank
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a text, those without a letter left out."""
    b = _LETTERS[np.frombuffer(f" {text} ".encode(), np.uint8)]
    codes = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    codes = codes[codes != 0x202020]
    return (codes * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int32)


@dataclass
class Profiles:
    languages: list[str]
    likelihoods: np.ndarray  # of each trigram, relative to the mean of all languages

    def mixture(self, text: str) -> list[tuple[str, float]]:
        """The languages of ``text`` with their shares, largest first; none
        if it has no trigram with a letter."""
        # However long the text, it has at most FEATURES different trigrams.
        times = np.bincount(trigrams(text), minlength=FEATURES)
        codes = np.flatnonzero(times)
        if not len(codes) or not self.languages:
            return []
        each, times = self.likelihoods[:, codes], times[codes].astype(np.float64)
        total = times.sum()
        alone = np.log(each) @ times
        chosen = [int(alone.argmax())]
        shares, fit, mixed = np.ones(1), float(alone.max()), each[chosen[0]]
        penalty = PENALTY * np.log(total + 1)
        while len(chosen) < len(self.languages):
            # The log-likelihood is concave, so its slope towards a language bounds what that can add.
            slope = each @ (times / mixed) - total
            slope[chosen] = -np.inf
            if slope.max() <= penalty:
                break
            more = [*chosen, int(slope.argmax())]
            new_shares = _shares(each[more], times, np.r_[shares * 0.9, 0.1])
            new_mixed = new_shares @ each[more]
            new_fit = float(np.log(new_mixed) @ times)
            if new_fit - fit <= penalty:
                break
            chosen, shares, fit, mixed = more, new_shares, new_fit, new_mixed
        found = sorted(zip(shares.tolist(), chosen), key=lambda x: (-x[0], x[1]))
        return [(self.languages[k], share) for share, k in found]


def _shares(each: np.ndarray, times: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Expectation-maximisation of the mixture's shares, from trigrams that
    occur so many ``times``."""
    for _ in range(STEPS):
        better = shares * (each @ (times / (shares @ each))) / times.sum()
        done = np.abs(better - shares).max() < 1e-3
        shares = better
        if done:
            break
    return shares / shares.sum()


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, whose languages are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> Profiles:
    """Profiles of the languages named in ``lang``, from at most
    ``training_rows`` documents that are not held out. The counts brought
    together are at most one for each language and trigram."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    chosen = hashed_sample(labelled.select("doc_id", "lang"), "doc_id", training_rows)
    rows = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                seen = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                seen += np.bincount(trigrams(text), minlength=FEATURES)
        for lang, seen in counts.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(seen[at])],
                ["lang", "trigram", "n"],
            )

    counted = rows.mapInArrow(count, "lang string, trigram int, n bigint").groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toArrow()
    langs = counted["lang"].to_pylist()
    languages = sorted(set(langs))
    counts = np.full((len(languages), FEATURES), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    counts[[place[x] for x in langs], counted["trigram"].to_numpy()] += counted["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    return Profiles(languages, (shares / shares.mean(axis=0)).astype(np.float32) if languages else shares)


def languages_column(text: Column, profiles: Profiles) -> Column:
    """The languages of each text as an array of (lang, share), largest
    share first; empty for a null text or one without letters."""

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def mixtures(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        found = [profiles.mixture(t or "") for t in texts.to_pylist()]
        return pa.array([[{"lang": x, "share": s} for x, s in f] for f in found], kind)

    return mixtures(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's main language: doc_id, held_out, lang_pred (``und``
    without letters) and score, the share of the text in that language."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    profiles = learn(docs)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", held_out().alias("held_out"), has_letter.alias("_letter"), languages_column(whole_text(), profiles).alias("_found"))
    first = F.when(F.col("_letter"), F.get("_found", F.lit(0)))
    return found.select(
        "doc_id", "held_out",
        F.coalesce(first["lang"], F.lit(NONE)).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"),
    )
