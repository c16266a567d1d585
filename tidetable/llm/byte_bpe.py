"""Byte-level BPE with a sentencepiece model made from a rank file.

A rank file lists byte strings and their merge ranks. The model is written
straight from it: every byte becomes one letter, an entry becomes a piece
spelled in those letters, and its score is the negative rank, so the piece
that merges first is the one of the lowest rank. Normalisation is the
identity. Texts are cut into pre-tokens by a pattern, and pre-tokens are
encoded one by one; decoding looks up each id's bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidetable.llm.support import DOCUMENT_COLUMNS, read_table, whole_text, without

# The split pattern that the rank files are made for.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Encoded pre-tokens that a worker remembers, in each of two generations.
REMEMBERED = 120_000
# Letter that stands for byte 0; byte b is the letter b places further on.
FIRST_LETTER = 0x100


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


_LETTERS = [chr(FIRST_LETTER + b) for b in range(256)]


def _letters(entry: bytes) -> str:
    return "".join(map(_LETTERS.__getitem__, entry))


def read_ranks(path: str) -> list[bytes]:
    """The entries of a rank file in the order of their ranks, which must
    run from 0 without gaps and include all 256 single bytes."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, filter(bytes.strip, lines))}
    entries = [ranks.get(i) for i in range(len(ranks))]
    if None in entries or len({e for e in entries if len(e) == 1}) < 256:
        raise ValueError(f"{path} is not a complete byte-level vocabulary")
    return entries


def sentencepiece_model(entries: list[bytes]) -> bytes:
    """The serialised model: pieces in rank order, then the unknown piece
    that the format asks for and byte-level text never needs."""
    unknown = len(entries)
    pieces = [
        _block(1, _block(1, _letters(e).encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -float(rank)))
        for rank, e in enumerate(entries)
    ]
    pieces.append(_block(1, _block(1, b"<unk>") + _number(3, 2)))
    trainer = _number(3, 2) + _number(4, unknown + 1) + _number(40, unknown)
    trainer += _number(41, -1) + _number(42, -1) + _number(43, -1)
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


class _Remembered(dict):
    """Ids by pre-token, as packed integers, encoded on first use. When full, the entries become
    the older generation, from which those still in use return."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, token: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self[token] = self.older.get(token) or self.encode(token)
        return ids


class Encoder:
    """Encodes whole texts with one vocabulary."""

    def __init__(self, entries: list[bytes]):
        import sentencepiece

        whole = {e: array("i", [rank]).tobytes() for rank, e in enumerate(entries)}
        pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(entries))

        def encode(token: str) -> bytes:
            raw = token.encode()
            return whole.get(raw) or array("i", pieces.encode(_letters(raw))).tobytes()

        self.ids = _Remembered(encode)
        self.split = regex.compile(PRE_TOKENS).findall

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        return b"".join(map(self.ids.__getitem__, self.split(text)))


@lru_cache(maxsize=2)
def _entries(packed: bytes) -> list[bytes]:
    return [base64.b64decode(e) for e in packed.split()]


@lru_cache(maxsize=2)
def _encoder(packed: bytes) -> Encoder:
    return Encoder(_entries(packed))


def _packed(rank_file: str) -> bytes:
    """The vocabulary as it travels to the executors, which may not see the file."""
    return b"\n".join(map(base64.b64encode, read_ranks(rank_file)))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_column(text: Column, rank_file: str) -> Column:
    """Token ids of each text, special tokens being ordinary text. A null or
    empty text has no ids."""
    packed = _packed(rank_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, offsets, ids = _encoder(packed), [0], bytearray()
        for t in texts:
            ids += encoder.encode(t.as_py() or "")
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    # Several columns use the ids: the plan must not encode again for each.
    return encode.asNondeterministic()(text)


def decode_column(ids: Column, rank_file: str) -> Column:
    """The bytes that each list of token ids stands for; null gives null."""
    packed = _packed(rank_file)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        entry = _entries(packed).__getitem__
        texts = (b"".join(map(entry, x.values.to_numpy().tolist())) if x.is_valid else None for x in lists)
        return pa.array(texts, pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) and ``n_tokens``; columns of
    those names are replaced. Every row stays, repeated ones too."""
    out = without(docs, "token_ids", "n_tokens")
    out = out.withColumn("token_ids", encode_column(whole_text(), rank_file or default_rank_file()))
    return out.withColumn("n_tokens", F.size("token_ids").cast("long"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the digests
    of both: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and
    decoded_sha256."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = encode_documents(docs).withColumn("decoded", decode_column(F.col("token_ids"), default_rank_file()))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pipeline stage: the documents with their token ids, one row for each
    given row. A null text has no tokens; an empty table gives no rows."""
    return encode_documents(docs.select(*DOCUMENT_COLUMNS))
