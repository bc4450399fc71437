"""Pack tokenized documents into sequences of one length by cutting-stock column generation."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from lineworks.llm.staging import staged
from lineworks.llm.words import chunks

#: How the byte-level vocabulary parts a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = {"<|endoftext|>": 50256}


@lru_cache(2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a vocabulary file, whose ids rise in the order of its merges.

    The file writes printable bytes as themselves and the others, in order, as the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in END_OF_TEXT}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


@lru_cache(2)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text; special tokens in it count as such."""
    try:
        return encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern gives up on about a million spaces in a row; this one is slower
        return np.array(tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(
    docs: DataFrame, *, id_col: str, text_col: str, vocabulary: str, length: int, end_id: int, rest_first: bool = False
) -> DataFrame:
    """``id_col``, start, length, ids and doc_tokens of each piece of each document.

    A document's ids, with ``end_id`` after them, are cut into pieces of ``length`` and a
    rest, which comes last or first.  ``ids`` holds them as little-endian unsigned 32-bit
    numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(token_ids(text or "", vocabulary), end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % length or length if rest_first else length, len(ids), length), len(ids)]
                    rows += [(i, a, b - a, ids[a:b].tobytes(), len(ids)) for a, b in pairwise(cuts)]
                of, start, size, ids, total = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(of)), pa.array(start), pa.array(size), pa.array(ids, pa.binary()), pa.array(total)],
                    names,
                )

    names = [id_col, "start", "length", "ids", "doc_tokens"]
    kinds = [docs.schema[id_col].dataType, LongType(), LongType(), BinaryType(), LongType()]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, StructType([StructField(n, k) for n, k in zip(names, kinds)]))


def best_pattern(values: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each size 1 .. len(values) to put in ``room`` for the highest value."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for space in range(1, room + 1):
        gains = best[space - np.arange(1, min(space, len(values)) + 1)] + values[: min(space, len(values))]
        size = int(gains.argmax())
        best[space], last[space] = (gains[size], size + 1) if gains[size] > best[space - 1] + 1e-12 else (best[space - 1], 0)
    pattern, space = np.zeros(len(values), np.int64), room
    while space:
        if last[space]:
            pattern[last[space] - 1] += 1
        space -= last[space] or 1
    return pattern


def cutting_stock(demand: np.ndarray, most_columns: int = 20_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, for ``demand[i]`` pieces of size i + 1 in room len(demand).

    The linear program starts from patterns of one size.  Its dual prices value the sizes; a
    knapsack over them gives the pattern that helps most, which enters the basis, until none
    helps.  The solution is rounded down; what is left over is placed largest first.
    """
    room = len(demand)
    used = np.flatnonzero(demand)
    basis = np.zeros((len(used), len(used)))
    np.fill_diagonal(basis, room // (used + 1))
    times = demand[used] / np.diag(basis) if len(used) else np.zeros(0)
    for _ in range(most_columns if len(used) else 0):
        prices = np.zeros(room)
        prices[used] = np.linalg.solve(basis.T, np.ones(len(used)))
        column = best_pattern(np.maximum(prices, 0), room)[used]
        if column @ prices[used] <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        with np.errstate(divide="ignore", invalid="ignore"):
            limits = np.where(change > 1e-9, times / change, np.inf)
        out = int(limits.argmin())
        step = limits[out]
        times = np.maximum(times - step * change, 0)
        times[out], basis[:, out] = step, column
    plan, left = [], demand.astype(np.int64).copy()
    for column, count in zip(np.rint(basis).astype(np.int64).T, times):
        pattern = np.zeros(room, np.int64)
        pattern[used] = column
        count = min(int(count + 1e-6), int((left[pattern > 0] // pattern[pattern > 0]).min(initial=1 << 62)))
        if count > 0:
            plan.append((pattern, count))
            left -= count * pattern
    while left.any():
        pattern, space = np.zeros(room, np.int64), room
        for size in range(room, 0, -1):
            pattern[size - 1] = min(left[size - 1], space // size)
            space -= pattern[size - 1] * size
        count = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, count))
        left -= count * pattern
    return plan


@dataclass
class Places:
    """For each size: from which rank on which sequences take how many of its pieces."""

    rank: list[np.ndarray]
    first: list[np.ndarray]
    each: list[np.ndarray]

    @classmethod
    def of(cls, plan: list[tuple[np.ndarray, int]], sizes: int) -> Places:
        rows: list[list[tuple[int, int, int]]] = [[] for _ in range(sizes)]
        taken, first = np.zeros(sizes, np.int64), 0
        for pattern, count in plan:
            for size in np.flatnonzero(pattern):
                rows[size].append((int(taken[size]), first, int(pattern[size])))
                taken[size] += pattern[size] * count
            first += count
        tables = [np.array(r, np.int64).reshape(-1, 3) for r in rows]
        return cls(*[[t[:, i] for t in tables] for i in range(3)])

    def sequence(self, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        out = np.empty(len(size), np.int64)
        for s in np.unique(size):
            own = np.flatnonzero(size == s)
            at = np.searchsorted(self.rank[s], rank[own], "right") - 1
            out[own] = self.first[s][at] + (rank[own] - self.rank[s][at]) // self.each[s][at]
        return out


def pack_pieces(pieces: DataFrame, *, id_col: str, length: int = 2048, sizes: int = 128, buckets: int = 256) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of ``length`` tokens at most.

    Lengths are rounded up to one of ``sizes`` steps.  Only their histogram reaches the
    driver, which solves the cutting-stock problem; each piece then finds its sequence from
    its rank among those of its size.  Ranks are counted in ``buckets`` of a size, so no
    task sorts all pieces of a common length.  Offsets have no gaps.  Places are worked out
    without the pieces' other columns, which are joined to them at the end.
    """
    step = length // sizes
    whole = staged(pieces.withColumn("__row", F.monotonically_increasing_id()))
    sized = whole.select(
        "__row",
        "length",
        (F.ceil(F.col("length") / step).cast("long") - 1).alias("__size"),
        F.pmod(F.xxhash64(id_col, "start"), F.lit(buckets)).alias("__bucket"),
    )
    before = Window.partitionBy("__size").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(
        sized.groupBy("__size", "__bucket").agg(F.count("*").alias("__n")).withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    )  # sizes * buckets rows at most
    demand = np.zeros(sizes, np.int64)
    for row in starts.groupBy("__size").agg(F.sum("__n").alias("n")).collect():
        demand[row["__size"]] = row["n"]
    places = Places.of(cutting_stock(demand), sizes)

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        return pd.Series(places.sequence(size.to_numpy(), rank.to_numpy()))

    among = F.row_number().over(Window.partitionBy("__size", "__bucket").orderBy("__row"))
    ranked = sized.join(F.broadcast(starts.drop("__n")), ["__size", "__bucket"]).withColumn("__rank", F.col("__before") + among - 1)
    placed = ranked.withColumn("sequence_id", sequence("__size", "__rank"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "__rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return whole.join(placed.select("__row", "sequence_id", "offset"), "__row").drop("__row")


def default_vocabulary() -> str:
    """The file of the byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Every document as token pieces in sequences of at most ``length`` tokens.

    One row for each piece: ``id_col``, start (the document's ids before it), length,
    doc_tokens, sequence_id, offset in the sequence, ``ids_crc32`` and, unless ``with_ids``
    is false, the ``ids`` themselves.  Each id lies in exactly one piece, and sequences are
    filled in the order of their offsets.

    A null or empty text is its end id alone.  Rows with equal ids are packed as documents of
    their own, and a null id stays null.  Very long texts give many full sequences.  Other
    columns are not carried along; an empty table gives an empty result.
    """
    pieces = token_pieces(docs, id_col=id_col, text_col=text_col, vocabulary=vocabulary or default_vocabulary(), length=length, end_id=end_id)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), id_col=id_col, length=length)
