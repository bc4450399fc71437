"""Pack whole documents into few sequences: large ones in pairs, small ones into what is left."""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.packing import default_vocabulary, token_pieces
from lineworks.llm.staging import staged


@dataclass
class Sequences:
    """Sequences that are being filled, kept as runs of alike ones, and where pieces went.

    ``runs[gap]`` lists (first sequence, count) of those with ``gap`` tokens free.
    ``places[size]`` lists (first rank, first sequence, pieces in each, offset of the first):
    the pieces of a size go to places by their rank, so no piece is looked at one by one.
    """

    room: int
    opened: int = 0
    runs: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    gaps: list[int] = field(default_factory=list)
    places: dict[int, list[tuple[int, int, int, int]]] = field(default_factory=dict)
    ranked: dict[int, int] = field(default_factory=dict)

    def leave(self, first: int, count: int, gap: int) -> None:
        """Keep ``count`` sequences from ``first`` on for pieces of at most ``gap`` tokens."""
        if count and gap:
            if gap not in self.runs:
                insort(self.gaps, gap)
            self.runs.setdefault(gap, []).append((first, count))

    def take(self, size: int) -> tuple[int, int, int]:
        """The fullest sequences with room for ``size``: first, count and gap; new ones have count 0."""
        at = bisect_left(self.gaps, size)
        if at == len(self.gaps):
            return self.opened, 0, self.room
        gap = self.gaps[at]
        first, count = self.runs[gap].pop()
        if not self.runs[gap]:
            del self.runs[gap], self.gaps[at]
        return first, count, gap

    def put(self, size: int, each: int, first: int, count: int, gap: int) -> None:
        """Put ``each`` pieces of ``size`` into each of ``count`` sequences that have ``gap`` free."""
        if count:
            rank = self.ranked.get(size, 0)
            self.places.setdefault(size, []).append((rank, first, each, self.room - gap))
            self.ranked[size] = rank + each * count

    def open(self, count: int) -> int:
        self.opened += count
        return self.opened - count


def best_fit(demand: np.ndarray) -> Sequences:
    """Places for ``demand[i]`` pieces of size i + 1, in sequences with room for len(demand).

    No sequence holds three pieces above a third of its room.  From the largest on, each of
    these is matched with the largest other one that fits beside it, which makes as many
    pairs as there can be.  The smaller sizes follow, largest first, each in the sequences
    that it leaves with the smallest gap.  Equal sizes are placed together, so the work
    depends on the number of sizes and not on that of the pieces.
    """
    room = len(demand)
    left = [0, *map(int, demand)]
    out = Sequences(room)
    large = [s for s in range(1, room + 1) if 3 * s > room and left[s]]
    for size in reversed(large):
        while left[size]:
            fits = [s for s in large if s <= min(size, room - size) and left[s] > (s == size)]
            other = fits[-1] if fits else 0
            pairs = left[size] // 2 if other == size else min(left[size], left[other]) if other else left[size]
            first = out.open(pairs)
            left[size] -= pairs
            if other == size:
                out.put(size, 2, first, pairs, room)
            else:
                out.put(size, 1, first, pairs, room)
                out.put(other, 1, first, pairs, room - size)
            left[other] -= pairs if other else 0
            out.leave(first, pairs, room - size - other)
    for size in range(room // 3, 0, -1):
        while left[size]:
            first, count, gap = out.take(size)
            each = gap // size
            if not count:
                count = -(-left[size] // each)
                first = out.open(count)
            full = min(count, left[size] // each)
            out.put(size, each, first, full, gap)
            out.leave(first, full, gap - each * size)
            left[size] -= full * each
            if full < count:
                rest = left[size]
                out.put(size, rest, first + full, 1 if rest else 0, gap)
                out.leave(first + full, 1 if rest else 0, gap - rest * size)
                out.leave(first + full + bool(rest), count - full - bool(rest), gap)
                left[size] = 0
    return out


def fill_sequences(pieces: DataFrame, *, length: int = 2048, buckets: int = 256) -> DataFrame:
    """``pieces`` (with a column ``length``) with ``sequence_id`` and ``offset``.

    Only the number of pieces of each length reaches the driver, which plans the sequences; a
    piece finds its place from its rank among those of its length.  Ranks are counted in
    ``buckets`` of a length, so no task sorts all pieces of a common one.  A piece that fills
    a sequence needs no rank: its sequence has a negative id.
    """
    whole = staged(pieces.withColumn("__row", F.monotonically_increasing_id()))
    filling = F.col("length") == length
    parts = whole.where(~filling).withColumn("__bucket", F.pmod(F.xxhash64("__row"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(
        parts.groupBy("length", "__bucket")
        .agg(F.count("*").alias("__n"))
        .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    )  # length * buckets rows at most
    demand = np.zeros(length, np.int64)
    for row in starts.groupBy("length").agg(F.sum("__n").alias("n")).collect():
        demand[row["length"] - 1] = row["n"]
    places = {size: np.array(rows).T for size, rows in best_fit(demand).places.items()}

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = sizes.to_numpy(), ranks.to_numpy()
        out = np.empty((2, len(size)), np.int64)
        for s in np.unique(size):
            own = np.flatnonzero(size == s)
            at = np.searchsorted(places[s][0], rank[own], "right") - 1
            from_rank, first, each, offset = places[s][:, at]
            nth = rank[own] - from_rank
            out[:, own] = first + nth // each, offset + nth % each * s
        return pa.StructArray.from_arrays(list(map(pa.array, out)), ["sequence_id", "offset"])

    among = F.row_number().over(Window.partitionBy("length", "__bucket").orderBy("__row"))
    ranked = parts.join(F.broadcast(starts.drop("__n")), ["length", "__bucket"])
    placed = ranked.withColumn("__place", place("length", F.col("__before") + among - 1))
    alone = whole.where(filling).select(*pieces.columns, (-1 - F.col("__row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.select(*pieces.columns, "__place.*").unionByName(alone)


def fit_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    length: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Every document in as few sequences of at most ``length`` tokens as best fit finds.

    One row for each piece: ``id_col``, ``piece`` from 0, start (the document's ids before
    it), length, doc_tokens, ids_crc32, sequence_id, offset in the sequence and, unless
    ``with_ids`` is false, the ``ids`` (little-endian unsigned 32-bit numbers).  Documents
    that fit in a sequence stay whole.  Longer ones are cut into full pieces after a first
    one with the rest.  Offsets have no gaps; sequence ids may have.

    A null or empty text is its end id alone.  Rows with equal ids are documents of their
    own, and a null id stays null.  Other columns are not carried along; an empty table gives
    an empty result.
    """
    pieces = token_pieces(
        docs,
        id_col=id_col,
        text_col=text_col,
        vocabulary=vocabulary or default_vocabulary(),
        length=length,
        end_id=end_id,
        rest_first=True,
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).withColumn("piece", F.ceil(F.col("start") / length).cast("int"))
    return fill_sequences(pieces if with_ids else pieces.drop("ids"), length=length)
