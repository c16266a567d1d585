"""Links between 64-bit fingerprints that differ in few bits.

The index is a hierarchy. Its upper nodes are masked bit patterns: the 64
bits are cut into ``max_bits + 2`` blocks, and each mask keeps two of them.
Two fingerprints that differ in at most ``max_bits`` bits agree on at least
two whole blocks, so they meet under at least one upper node. Under a node,
fingerprints are sorted by Gray rank, which puts those that differ in few
bits close to each other. Runs of neighbours form the lower nodes, which
again keep the bits that all their members share. A search compares nodes
first: the differing shared bits add up to a lower bound, and where it
exceeds the limit, the whole group is skipped.

Only connectivity is wanted, so a node yields at most one link for each
member, and groups that are known to be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 32
# Members of an upper node that one task compares with each other. Larger
# nodes are dealt out in parts, each pair of parts being a task's work.
NODE_MEMBERS = 20_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def block_masks(max_bits: int) -> list[int]:
    """Masks that keep two of ``max_bits + 2`` blocks of the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of ``labels`` that the links i-j connect; a group is
    labelled with its smallest position."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        to = np.arange(len(labels))
        np.minimum.at(to, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := to[to], to):
            to = further
        labels = to[labels]


def connect_node(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Labels of the groups that links of at most ``max_bits`` bits form
    among ``codes``, which are in Gray order."""
    n = len(codes)
    labels = np.arange(n)
    near = np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits
    labels = merge_labels(labels, np.flatnonzero(near), np.flatnonzero(near) + 1)
    levels = []  # from the leaves up: (bits that members share, mask of those bits)
    bits, mask = codes, np.full(n, ~np.uint64(0))
    while len(bits) > LEAF:
        starts = np.arange(0, len(bits), LEAF)
        both, any_ = np.bitwise_and.reduceat(bits, starts), np.bitwise_or.reduceat(bits, starts)
        mask = np.bitwise_and.reduceat(mask, starts) & ~(both ^ any_)
        bits = both
        levels.append((bits, mask))
    top = len(bits)
    pairs = np.stack(np.triu_indices(top), axis=1)
    for depth in range(len(levels), 0, -1):
        bits, mask = levels[depth - 1]
        a, b = pairs[:, 0], pairs[:, 1]
        pairs = pairs[np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= max_bits]
        pairs = pairs[np.argsort(pairs[:, 1] - pairs[:, 0], kind="stable")]
        below = len(levels[depth - 2][0]) if depth > 1 else n
        if depth > 1:
            pairs = np.concatenate([_children(pairs[k : k + 4096], below) for k in range(0, len(pairs), 4096)] or [pairs])
            continue
        starts = np.arange(0, n, LEAF)
        for k in range(0, len(pairs), 1024):
            some = pairs[k : k + 1024]
            low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
            joined = (low[some[:, 0]] == high[some[:, 0]]) & (low[some[:, 1]] == high[some[:, 1]])
            some = some[~(joined & (low[some[:, 0]] == low[some[:, 1]]))]
            labels = _connect(labels, codes, _children(some, n), max_bits)
    return labels if levels else _connect(labels, codes, pairs, max_bits)


def _children(pairs: np.ndarray, count: int) -> np.ndarray:
    """All pairs of a child of one node and a child of the other, each once."""
    step = np.arange(LEAF)
    a = np.repeat(pairs[:, :1] * LEAF + step, LEAF, axis=1).ravel()
    b = np.tile(pairs[:, 1:] * LEAF + step, (1, LEAF)).ravel()
    return np.stack([a, b], axis=1)[(a <= b) & (b < count)]


def _connect(labels: np.ndarray, codes: np.ndarray, pairs: np.ndarray, max_bits: int) -> np.ndarray:
    a, b = pairs[:, 0], pairs[:, 1]
    near = np.bitwise_count(codes[a] ^ codes[b]) <= max_bits
    return merge_labels(labels, a[near], b[near])


def connect_nodes(node: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """Labels as of :func:`connect_node` for many nodes at once; ``node``
    names the node of each code, equal names being next to each other."""
    labels = np.arange(len(codes))
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    sizes = np.diff(np.r_[starts, len(codes)])
    for start, size in zip(starts[sizes > LEAF].tolist(), sizes[sizes > LEAF].tolist()):
        labels[start : start + size] = connect_node(codes[start : start + size], max_bits) + start
    left = np.repeat(np.where(sizes > LEAF, 0, sizes), sizes)  # small nodes: every member with each later one
    at = np.flatnonzero(left > 1)
    end = np.repeat(starts + sizes, sizes)
    for step in range(1, LEAF):
        at = at[at + step < end[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= max_bits]
        labels = merge_labels(labels, near, near + step)
    return labels


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect every two rows whose fingerprints differ in
    at most ``max_bits`` bits, directly or through others that do.

    ``fingerprints`` has the columns ``code`` (bigint, the 64 bits) and
    ``id`` (bigint), no code twice.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in block_masks(max_bits)])
    nodes = fingerprints.select("code", "id", F.posexplode(masks).alias("mask", "kept"))
    nodes = nodes.select("code", "id", "mask", F.col("code").bitwiseAND(F.col("kept")).alias("bits"))
    crowded = nodes.groupBy("mask", "bits").count().where(F.col("count") > NODE_MEMBERS)
    nodes = nodes.join(crowded, ["mask", "bits"], "left")
    parts = F.ceil(F.coalesce(F.col("count"), F.lit(1)) / NODE_MEMBERS).cast("int")
    part = F.pmod(F.xxhash64("code"), parts)
    nodes = nodes.select("code", "id", "mask", "bits", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    node = F.xxhash64("mask", "bits", F.least("part", "other"), F.greatest("part", "other"))
    nodes = nodes.select(node.alias("node"), "code", "id").repartition("node").sortWithinPartitions("node")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, code, ids in _whole_nodes(batches):
            code = code.view(np.uint64)
            order = np.lexsort((gray_rank(code), node))
            node, code, ids = node[order], code[order], ids[order]
            to = connect_nodes(node, code, max_bits)
            linked = np.flatnonzero(to != np.arange(len(to)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[to[linked]])], ["a", "b"])

    return nodes.mapInArrow(connect, "a bigint, b bigint")


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of sorted batches, dealt anew so that no node is cut."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [np.asarray(c) for c in batch.columns]
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last node may go on
        if cut or (held and held[-1][0][-1] != columns[0][0]):
            yield tuple(map(np.concatenate, zip(*held, [c[:cut] for c in columns])))
            held = []
        held.append([c[cut:] for c in columns])
    if held:
        yield tuple(map(np.concatenate, zip(*held)))
