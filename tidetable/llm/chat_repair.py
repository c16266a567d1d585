"""Repair of broken conversations with the cheapest edits.

A conversation is sound if it is empty, or if user and assistant alternate,
from a user to an assistant, after at most one system message. Each message
is kept, given another role or deleted, and empty messages may be inserted.

What is left to pay from a message on depends on the roles so far only
through four states. Less their minimum, the four costs take few different
values, so a table tells for every such vector and every block of four
messages which vector holds before the block, and what it adds (the method
of the Four Russians). Conversations are read backwards by lookups of whole
blocks. Edits are then traced forwards, and only there is a block expanded
into its messages: from the vector behind it backwards, so that among edits
of equal cost the one first in the alphabet is known to be safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetable.llm.support import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLOCK = 4
ROLES = "sua"  # initials of system, user and assistant
START, SYSTEM, USER, ASSISTANT = range(4)  # what the last message left in place was
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The state that a message with the one role that may be written here leads to.
WRITTEN = (USER, USER, ASSISTANT, USER)
AT_END = (0, 2 * INSERT, INSERT, 0)

# A message as one number: 0 must go; else its role (s, u, a, other), cut off or not.
SYMBOLS = 1 + 2 * (len(ROLES) + 1)
WHITE_SPACE = " \t\n\x0b\x0c\r"
REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _choices(symbol: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Edits of a message, in alphabetical order: letter, next state, cost
    to the end if ``after`` holds the costs behind the message."""
    yield "D", state, DELETE + after[state]
    if symbol:
        role, cut_off = divmod(symbol - 1, 2)
        extra = TRUNCATED * cut_off
        kept = FOLLOWS.get((state, (ROLES + "?")[role]))
        if kept is not None:
            yield "K", kept, KEEP + extra + after[kept]
        yield "R", WRITTEN[state], REROLE + extra + after[WRITTEN[state]]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end in front of a message, insertions included."""
    costs = [min(c for _, _, c in _choices(symbol, state, after)) for state in range(4)]
    for _ in costs:
        costs = [min(c, INSERT + costs[WRITTEN[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@cache
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors of costs less their minimum, and for each vector behind a
    block and each block the vector in front of it and the cost it adds."""
    vectors, to, cost = [AT_END], [], []
    for vector in vectors:  # grows while it is read
        to.append([]), cost.append([])
        for symbol in range(SYMBOLS):
            found = _before(symbol, vector)
            least = min(found)
            found = tuple(c - least for c in found)
            if found not in vectors:
                vectors.append(found)
            to[-1].append(vectors.index(found)), cost[-1].append(least)
    step, price = np.array(to), np.array(cost)
    to, cost = step, price
    for _ in range(BLOCK - 1):  # one more symbol in front: the new leading digit
        to, cost = (
            step[to].transpose(0, 2, 1).reshape(len(vectors), -1),
            (price[to] + cost[:, :, None]).transpose(0, 2, 1).reshape(len(vectors), -1),
        )
    return vectors, to, cost


@lru_cache(100_000)
def _trace(vector: int, block: int, length: int, state: int) -> tuple[str, int]:
    """The edits of a block of ``length`` messages and the state behind it,
    when ``vector`` holds behind it and ``state`` in front."""
    symbols = [block // SYMBOLS**k % SYMBOLS for k in reversed(range(length))]
    costs = [_tables()[0][vector]]
    for symbol in reversed(symbols):
        costs.append(_before(symbol, costs[-1]))
    edits = ""
    for symbol, after in zip(symbols, costs[-2::-1]):
        here = _before(symbol, after)
        while True:
            options = [*_choices(symbol, state, after), ("I", WRITTEN[state], INSERT + here[WRITTEN[state]])]
            letter, to, _ = min(o for o in options if o[2] == here[state])
            edits, state = edits + letter, to
            if letter != "I":
                break
    return edits, state


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given as the
    numbers of its messages: K(eep), R(erole), D(elete), I(nsert). Of equally
    cheap ones, the first in ASCII order."""
    _, to, cost = _tables()
    odd = len(symbols) % BLOCK  # messages in front of the first whole block
    weights = SYMBOLS ** np.arange(BLOCK)[::-1]
    blocks = (symbols[odd:].reshape(-1, BLOCK).astype(np.int64) @ weights).tolist()
    vector, total, behind = 0, 0, []
    for block in reversed(blocks):
        behind.append(vector)
        total += int(cost[vector, block])
        vector = int(to[vector, block])
    edits, state = [], START
    if odd:
        head = int(symbols[:odd].astype(np.int64) @ weights[-odd:])
        costs = _tables()[0][vector]
        for symbol in symbols[:odd][::-1].tolist():
            costs = _before(symbol, costs)
        piece, state = _trace(vector, head, odd, state)
        edits.append(piece)
        total += costs[START]
    else:
        total += _tables()[0][vector][START]
    for block, after in zip(blocks, reversed(behind)):
        piece, state = _trace(after, block, BLOCK, state)
        edits.append(piece)
    return total, "".join(edits) + "I" * (AT_END[state] // INSERT)


def _described(turns: DataFrame) -> DataFrame:
    """``turns`` with the digest of role and text, the role's initial and
    the fault that a message has by itself."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    # The last character that is not white space; none in a blank message.
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", 1).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"),
        F.left(text, F.lit(OPENING)).alias("opening"), F.left(role, F.lit(1)).alias("initial"), fault.alias("fault"),
    )


# Messages of one turn go by role and text, of which the beginning travels.
ORDER = ["turn", "role", "opening", "digest"]
OPENING = 40


def _in_order(rows: DataFrame, *first: str | Column) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, *ORDER)


def _runs(keys: list) -> Iterator[tuple[object, int, int]]:
    """Each run of equal keys: the key, its first place and the one behind it."""
    start = 0
    for key, same in groupby(keys):
        end = start + sum(1 for _ in same)
        yield key, start, end
        start = end


class _Conversation:
    """What is known of a conversation while its messages pass by: a byte
    for each of them, and counts."""

    def __init__(self, key):
        self.key, self.symbols, self.initials = key, bytearray(), ""
        self.faults, self.illegal = [0, 0, 0, 0], 0
        self.turns, self.low, self.high = 0, None, None
        self.last = None

    def add(self, turns: list, digests: list, initials: list, faults: list, firsts: list) -> None:
        before = self.initials
        for turn, digest, initial, fault, first in zip(turns, digests, initials, faults, firsts):
            if turn is not None and turn != self.high:
                self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
            if fault != 1 and (not first or self.last == (turn, digest)):
                fault = 2
            self.last = (turn, digest)
            self.faults[fault] += 1
            role = ROLES.find(initial) if initial else -1
            self.symbols.append(0 if fault in (1, 2) else 1 + 2 * (role if role >= 0 else len(ROLES)) + (fault == 3))
            if before is not None and len(self.symbols) > 1:
                self.illegal += before + initial not in ("su", "ua", "au")
            before = initial
        self.initials = before

    def report(self) -> tuple:
        cost, audit = cheapest_edits(np.frombuffer(self.symbols, np.uint8))
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults[1:], self.illegal, cost, audit)


def _reports(marked: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: _Conversation | None = None
        names = [field.split()[0] for field in REPORT.split(", ")]
        kinds = [*[pa.int64()] * 7, pa.string()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for found in batches:
            done, columns = [], [found[c].to_pylist() for c in ("turn", "digest", "initial", "fault", "first")]
            for key, start, end in _runs(found["conv_id"].to_pylist()):
                if open_ is None or open_.key != key:
                    if open_ is not None:
                        done.append(open_.report())
                    open_ = _Conversation(key)
                open_.add(*[c[start:end] for c in columns])
            yield batch(done)
        if open_ is not None:
            yield batch([open_.report()])

    return _in_order(marked).mapInArrow(read, REPORT)


def _apply(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The messages that the edits leave. A conversation's edits arrive in
    front of its messages, which then pass by once."""
    plans = reports.select("conv_id", "audit")
    both = rows.select("conv_id", *ORDER, "text").unionByName(plans, allowMissingColumns=True)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def put(key, turn, role, text, to):
                nonlocal place, state
                out.append((key, place, turn, role, text))
                place, state = place + 1, to

            def inserts(key):
                nonlocal at
                while at < len(audit) and audit[at] == "I":
                    put(key, None, "assistant" if state == USER else "user", "", WRITTEN[state])
                    at += 1

            for key, turn, role, text, plan in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "audit"))):
                if plan is not None:
                    audit, at, place, state = plan, 0, 0, START
                    inserts(key)
                    continue
                if audit[at] == "K":
                    put(key, turn, role, text, FOLLOWS[state, role[0]])
                elif audit[at] == "R":
                    put(key, turn, "assistant" if state == USER else "user", text, WRITTEN[state])
                at += 1
                inserts(key)
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "at", "turn", "role", "text"])

    return _in_order(both, F.col("audit").isNull()).mapInArrow(edit, "conv_id bigint, at bigint, turn bigint, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the messages of all after repair.

    ``turns`` has conv_id, turn, role and text. Messages are taken in the
    order of ``turn``, nulls first; those of one turn by role and text. The
    report counts missing turns (``gaps``), messages that are ``blank``,
    ``duplicate`` (role and text as in an earlier one) or ``truncated`` (not
    ended by ``.``, ``!`` or ``?``), each by its first fault only, and
    neighbours whose roles do not follow each other (``illegal``). ``cost``
    and ``audit`` are those of the cheapest edits. Blank messages and
    duplicates have to go; a truncated one that stays costs extra.

    The repaired messages have conv_id, at (0, 1, 2, ...), turn (null for an
    inserted one), role and text. Those of a conversation are next to each
    other in one partition, in order. A null role or text counts as a space.
    Rows without conv_id are one conversation. An empty table gives none.

    A task that reads a long conversation holds one byte for each message.
    """
    rows = _described(turns)
    slim = materialize(rows.select("conv_id", *ORDER, "initial", "fault"), "chat-messages")
    # Nulls come first, as an order of their own beside the turn.
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    firsts = slim.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(F.min(turn).alias("_first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest"))
    marked = slim.join(firsts, same).select("conv_id", *ORDER, "initial", "fault", (turn == F.col("_first")).alias("first"))
    reports = materialize(_reports(marked), "chat-reports")
    return reports, _apply(rows, reports)
