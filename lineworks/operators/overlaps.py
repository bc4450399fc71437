"""Pairs of sets that may have much in common, found without writing out every pair that meets.

The items are dealt into groups, and one task searches each group: it has the part of every set
that lies in its group.  Two sets that share n items share at least n / groups of them in some
group, so only pairs that do are passed on.  Before that, a short bitmap of each whole set tells
most other pairs apart, since sets that share much differ in few bits.  Last, what the groups
found of a pair is added up: most pairs that looked alike in one group share too little in all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items, counted in every set that has them, that one task searches; they take about 300 MB.
GROUP_ITEMS = 4_000_000
#: Meetings of two sets that a task looks at together, about.
CHUNK = 1_000_000
BITS = 512

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def by_group(groups: int) -> BatchFunction:
    """Splits sets by the group of their items and adds the bitmap of the whole set to each part."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items").flatten().to_numpy()
            rows = np.repeat(np.arange(len(batch)), batch.column("items").value_lengths().to_numpy())
            bits = np.zeros((len(batch), BITS), bool)
            bits[rows, items % BITS] = True
            bitmaps = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BITS // 8), len(batch), [None, pa.py_buffer(np.packbits(bits, axis=1))])
            group = items // BITS % groups
            order = np.lexsort((group, rows))
            rows, group = rows[order], group[order]
            starts = np.flatnonzero(np.diff(rows * groups + group, prepend=-1))
            ends = np.append(starts, len(rows)).astype(np.int32)
            of_part = batch.select(["name", "size", "left"]).take(pa.array(rows[starts]))
            parts = pa.ListArray.from_arrays(pa.array(ends), pa.array(items[order]))
            bitmap = bitmaps.take(pa.array(rows[starts])).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(group[starts].astype(np.int32)), *of_part.columns, parts, bitmap], ["group", *of_part.schema.names, "items", "bitmap"])

    return split


def meetings(parts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Two arrays of row numbers: a pair of rows for every item that both have, all of a first row together."""
    lengths = parts["items"].combine_chunks().value_lengths().to_numpy()
    items = parts["items"].combine_chunks().flatten().to_numpy()
    rows = np.repeat(np.arange(len(parts)), lengths)
    order = np.argsort(items, kind="stable")
    with_item = rows[order]
    last = np.flatnonzero(np.diff(items[order], append=-1))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    partners = np.repeat(last, np.diff(last, prepend=-1))[place] - place  # later rows with the same item
    item_ends = np.cumsum(lengths)
    done = np.cumsum(partners)[item_ends - 1]
    row = 0
    while row < len(parts):
        start = item_ends[row - 1] if row else 0
        until = max(row + 1, int(np.searchsorted(done, (done[row - 1] if row else 0) + CHUNK, "right")))
        times, own = partners[start : item_ends[until - 1]], slice(start, item_ends[until - 1])
        first = np.repeat(place[own] + 1 - np.cumsum(times) + times, times)
        yield np.repeat(rows[own], times), with_item[first + np.arange(len(first))]
        row = until


def alike_in_group(groups: int, least_shared: int, least_similarity: float) -> BatchFunction:
    """Finds the pairs that share so much of a group that they may share enough in all.

    ``more`` tells how many items a pair shares here beyond the most that it may share in a group
    which doesn't report it; over all groups a pair that shares enough has at least ``enough``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if len(batch)]
        if not found:
            return
        parts = pa.Table.from_batches(found)
        size, left = parts["size"].to_numpy(), parts["left"].to_numpy()
        bitmaps = np.frombuffer(b"".join(parts["bitmap"].to_pylist()), np.uint64).reshape(len(parts), -1)
        for a, b in meetings(parts):
            both = size[a] + size[b]
            needed = np.maximum(least_shared, both * (least_similarity / (1 + least_similarity)) - 1e-6)
            listed = needed - np.maximum(left[a], left[b])
            differing = sum(np.bitwise_count(word[a] ^ word[b]).astype(np.int64) for word in bitmaps.T)
            near = np.flatnonzero(both - left[a] - left[b] - differing >= 2 * listed)
            _, at, shared = np.unique(a[near] * len(parts) + b[near], return_index=True, return_counts=True)
            least = np.ceil(listed[near][at]).astype(np.int64)
            unreported = np.maximum(0, -(-least // groups) - 1)
            reported = shared > unreported
            if reported.any():
                names = [parts["name"].take(pa.array(side[near[at[reported]]])).combine_chunks() for side in (a, b)]
                more, enough = shared - unreported, least - groups * unreported
                yield pa.RecordBatch.from_arrays([*names, pa.array(more[reported]), pa.array(enough[reported])], ["a", "b", "more", "enough"])

    return search


def pairs_to_compare(sets: DataFrame, items: int, least_shared: int, least_similarity: float) -> DataFrame:
    """Names, ``a`` before ``b``, of all pairs of sets that may share enough, and of some that don't.

    ``sets`` has a ``name``, the ``size``, hashes of its ``items`` from 0 up, and how many are
    ``left`` out of them: of two sets that share enough, either must list one shared item, and all
    that come before the last item of its list in an order that is the same for all sets.
    ``items`` is about the number of items in all sets.
    """
    groups = -(-items // GROUP_ITEMS) or 1
    parts = sets.select("name", "size", "left", "items").mapInArrow(by_group(groups), "group int, name string, size long, left long, items array<int>, bitmap binary")
    alike = alike_in_group(groups, least_shared, least_similarity)
    pairs = parts.repartitionById(groups, F.col("group")).mapInArrow(alike, "a string, b string, more long, enough long")
    in_order = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "more", "enough")  # groups order them differently
    # A group reports a pair once: its task would hold all its pairs and find none to add up.
    dealt = in_order.repartition("a", "b")
    return dealt.groupBy("a", "b", "enough").agg(F.sum("more").alias("more")).where("more >= enough").select("a", "b")
