"""Near copies by SimHash fingerprints, searched with a Gray-order hierarchical index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.components import connected_components
from lineworks.llm.staging import staged

BITS = 64
LEAF = 8
MOST_CODES = 1 << 15


def fingerprint(text: bytes, shingle: int, seed: int = 42, piece: int = 1 << 16) -> int:
    """Bit i is set if it is set in over half the XXH64 hashes of the text's shingles.

    A-Z are lowered.  Shingles are ``shingle`` consecutive words joined by a space, repeats
    included; a shorter text is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle - 1 :] or ends[-1:]
    set_in = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(ends), piece):
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts[i : i + piece], ends[i : i + piece])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        set_in += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long (the unsigned value's bits); null text: 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        values = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class GrayIndex:
    """Codes in Gray order under nodes that hold the bits all codes below them share.

    A node keeps only shared bits that its parent hasn't: a search adds up differences on
    the way down and drops a node, with everything below it, once they exceed the limit.
    """

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        every, some = codes[self.order], codes[self.order]
        levels = [(every, ~np.zeros(len(codes), np.uint64))]
        while len(every) > LEAF:
            at = np.arange(0, len(every), LEAF)
            every, some = np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)
            levels.append((every, ~(every ^ some)))
        self.levels = []
        above = np.zeros(1, np.uint64)
        for pattern, shared in reversed(levels):
            parents = np.repeat(above, LEAF)[: len(pattern)] if self.levels else above
            self.levels.append((pattern, shared & ~parents))
            above = shared

    def within(self, codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j): codes[i] differs in ``most`` bits at most from the index's code j."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(codes)), top), np.tile(np.arange(top), len(codes))
        differ = np.zeros(len(query), np.int64)
        for depth, (pattern, own) in enumerate(self.levels):
            if depth:
                query, differ = np.repeat(query, LEAF), np.repeat(differ, LEAF)
                node = (node[:, None] * LEAF + np.arange(LEAF)).ravel()
                real = node < len(pattern)
                query, node, differ = query[real], node[real], differ[real]
            differ = differ + np.bitwise_count((codes[query] ^ pattern[node]) & own[node])
            near = differ <= most
            query, node, differ = query[near], node[near], differ[near]
        return query, self.order[node]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every pair, and all that share their labels, the smallest label."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, up := label[label]):
            label[:] = up


def group_labels(codes: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """For rows sorted by group: the first row reached from each over links in its group."""
    label = np.arange(len(codes))
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(codes)])
    for start, n in zip(starts[sizes > 1], sizes[sizes > 1]):
        own = codes[start : start + n]
        index, labels = GrayIndex(own), np.arange(n)
        for i in range(0, n, 1024):
            query, found = index.within(own[i : i + 1024], most)
            join_labels(labels, query + i, found)
        label[start : start + n] = labels + start
    return label


def _links(most: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows (key, code, node) sorted by key: a link from each node to its group's label."""
        held: list[tuple[np.ndarray, ...]] = []

        def linked(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            key, code, node = rows
            label = group_labels(code.view(np.uint64), key, most)
            away = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(node[away]), pa.array(node[label[away]])], ["a", "b"])

        for batch in batches:
            rows = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(rows[0]):
                continue
            cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last key may go on in the next batch
            if held and (cut or held[0][0][0] != rows[0][0]):
                yield linked(tuple(map(np.concatenate, zip(*held, tuple(c[:cut] for c in rows)))))
                held = []
            elif cut:
                yield linked(tuple(c[:cut] for c in rows))
            held.append(tuple(c[cut:] for c in rows))
        if held:
            yield linked(tuple(map(np.concatenate, zip(*held))))

    return links


def keys(code: Column, most: int, bits: int) -> Column:
    """Parts of ``bits`` bits of a code such that two codes that differ in ``most`` share one.

    The bits are cut into ``most`` + 1 blocks, of which the differences leave one alone.  If a
    block is shorter than a part, there are more blocks, and a part comes from several.
    """
    together = next(n for n in range(1, BITS) if BITS // (most + n) * n >= bits)
    edges = [i * BITS // (most + together) for i in range(most + together + 1)]
    parts = combinations([range(a, b) for a, b in zip(edges, edges[1:])], together)
    masks = {sum(1 << bit for bit in list(chain(*part))[:bits]) for part in parts}
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in sorted(masks)]
    return F.array(*[F.xxhash64(F.lit(m), code.bitwiseAND(F.lit(m))) for m in signed])


def grouped(codes: DataFrame, most: int) -> DataFrame:
    """``key``, ``fingerprint`` and ``node``: each code once for each of its keys.

    Keys have as many bits as it takes to keep groups at ``MOST_CODES`` codes or below, so an
    index fits into a task and is worth its while at any size of the table.
    """
    bits = max(0, math.ceil(math.log2(max(1, 1.5 * codes.count() / MOST_CODES))))
    while True:
        keyed = codes.select(F.explode(keys(F.col("fingerprint"), most, bits)).alias("key"), "fingerprint", "node")
        largest = keyed.groupBy("key").count().agg(F.max("count")).first()[0] or 0
        if largest <= MOST_CODES or bits >= BITS // 2:
            return keyed
        bits += max(1, math.ceil(math.log2(largest / MOST_CODES)))


def near_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, most: int = 3
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in ``most`` bits at most are linked;
    ``component_id`` is the smallest id reachable.  Equal fingerprints are first collapsed
    to one row, so copies never meet in a task.  The others meet where they share a part of
    their bits (:func:`keys`), each such group is searched with a :class:`GrayIndex`, and
    only one link for each member leaves it.  No link is missed.

    Null, empty and blank texts have fingerprint 0 and are linked like any other.  Rows with
    equal ids count as one document.  A document with a null id belongs to its group but
    never names it; a group of null ids only has a null component.  An empty table gives an
    empty result.
    """
    marked = staged(docs.select(F.col(id_col).alias(id_col), fingerprints(F.col(text_col), shingle).alias("fingerprint")))
    codes = staged(marked.groupBy("fingerprint").agg(F.min(id_col).alias("node")))
    links = grouped(codes.where("node is not null"), most).repartition("key").sortWithinPartitions("key").mapInArrow(_links(most), "a long, b long")
    found = codes.join(connected_components(links), "node", "left")
    found = found.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(found, "fingerprint").select(id_col, "fingerprint", "component_id")
