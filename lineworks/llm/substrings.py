"""Remove passages that an earlier document has too, found by seeds that are extended."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lineworks.llm.staging import staged
from lineworks.llm.words import Spans, chunks, words_of

SEED_WORDS = 5


def text_tags(texts: pa.Array) -> np.ndarray:
    """16 bits of each text's checksum, which tell apart texts of rows with equal ids."""
    return np.array([zlib.crc32(t.as_buffer()) & 0xFFFF if t.is_valid else 0 for t in texts.cast(pa.large_binary())], np.int64)


def packed(start: np.ndarray, windows: np.ndarray | int, tag: np.ndarray) -> np.ndarray:
    """A run of windows in one long: first word, number of windows (up to 16) and the text's tag."""
    return (start << 20) | ((windows - 1) << 16) | tag


def unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return at >> 20, ((at >> 16) & 15) + 1, at & 0xFFFF


def _by_text(lists: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs listed for each text that are its own: text, first word among all words, windows."""
    lists = lists.cast(pa.large_list(pa.int64()))
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists])
    of = np.repeat(np.arange(len(lists)), sizes)
    start, windows, tag = unpacked(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
    own = tag == text_tags(texts)[of]
    return of[own], start[own] + first[of[own]], windows[own]


def id_ranks(ids: pa.Array) -> np.ndarray:
    """The place of each id in their order; equal ids share one."""
    return pc.rank(ids, sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)


def after_an_equal(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each row: whether one with an equal key has a smaller rank."""
    _, group = np.unique(keys, return_inverse=True)
    least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, rank)
    return rank > least[group]


def between_others(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each row: whether it lies between two of its key, in order of rank, whose ranks differ."""
    order = np.lexsort((rank, keys))
    keys, rank = keys[order], rank[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    size = np.diff(first, append=len(keys))
    inside = np.repeat(rank[first] != rank[first + size - 1], size)
    inside[first] = inside[first + size - 1] = False
    out = np.empty(len(keys), bool)
    out[order] = inside
    return out


def _seeds(least: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each run of windows that share a seed.

        The seed of a window of ``least`` words is its smallest hash of ``SEED_WORDS``
        words (winnowing): equal windows have equal seeds, wherever they are.

        What the texts at hand settle needs no look at others: ``known`` is true for a run
        that a smaller id has too, and false for one to be compared window by window since
        its seed has other runs.  These rows lose their seed.  Of a seed that many texts
        share, each megabyte of text so sends on its smallest and largest id only.
        """
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part.column("text"))
                counts = words.counts()
                of = np.repeat(np.arange(len(counts)), counts)
                window = np.arange(len(of))
                window = window[window + least <= words.first[of + 1]]
                if not len(window):
                    continue
                spans = Spans(words.hashes())
                starts = np.arange(len(of) - SEED_WORDS + 1)
                grams = spans.hashes(starts, starts + SEED_WORDS)
                views = np.lib.stride_tricks.sliding_window_view(grams, least - SEED_WORDS + 1)
                seed = window + views[window].argmin(1)
                begins = np.flatnonzero(np.r_[True, (seed[1:] != seed[:-1]) | (window[1:] != window[:-1] + 1)])
                size = np.diff(np.r_[begins, len(window)])
                start, doc = window[begins], of[window[begins]]
                key, run = grams[seed[begins]], spans.hashes(start, start + size - 1 + least)
                rank = id_ranks(part.column("id"))[doc]
                known = after_an_equal(run, rank)
                settled, rest = known.copy(), np.flatnonzero(~known)
                settled[rest] = between_others(key[rest], rank[rest])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64), mask=settled),
                        pa.array(run.view(np.int64)),
                        part.column("id").take(pa.array(doc)),
                        pa.array(packed(start - words.first[doc], size, text_tags(part.column("text"))[doc])),
                        pa.array(known, mask=~settled),
                    ],
                    ["seed", "run", "id", "at", "known"],
                )

    return seeds


def _windows(least: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A hash of every single window of the listed runs; null if a smaller id at hand has it too."""
        for batch in batches:
            for part in chunks(batch, "text"):
                words = words_of(part.column("text"))
                of, start, count = _by_text(part.column("runs"), part.column("text"), words.first)
                if not len(of):
                    continue
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                of, start = np.repeat(of, count), np.repeat(start, count) + step
                hashes = Spans(words.hashes()).hashes(start, start + least)
                at = packed(start - words.first[of], 1, text_tags(part.column("text"))[of])
                known = after_an_equal(hashes, id_ranks(part.column("id"))[of])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64), mask=known), part.column("id").take(pa.array(of)), pa.array(at)], ["window", "id", "at"]
                )

    return windows


def repeated_runs(docs: DataFrame, least: int) -> DataFrame:
    """``id`` and ``at`` (see :func:`packed`) of the windows that also start in a smaller id.

    Seeds are joined across documents.  Where a whole run of windows is the same, the match
    extends over all of it.  The runs at the ends of a match share only the seed, so they are
    extended word by word: each of their windows is compared.  Both comparisons look up the
    smallest id of an equal text instead of pairing documents, so a passage that a third of
    the documents have costs a row for each of them, not for each pair.
    """
    docs = docs.where("id is not null")
    place = [docs.schema["id"], StructField("at", LongType())]
    runs = docs.mapInArrow(
        _seeds(least), StructType([StructField("seed", LongType()), StructField("run", LongType()), *place, StructField("known", BooleanType())])
    )
    spread = F.xxhash64("id", "at")  # rows that are settled go anywhere
    runs = runs.withColumn("seed", F.coalesce("seed", spread)).repartition("seed")
    same_run, same_seed = Window.partitionBy("seed", "run"), Window.partitionBy("seed")
    met = (
        runs.withColumn("settled", F.col("known").isNotNull())
        .withColumn("known", F.coalesce("known", F.col("id") > F.min("id").over(same_run)))
        .withColumn("shared", F.min("id").over(same_seed) < F.max("id").over(same_seed))
        .withColumn("varied", F.min("run").over(same_seed) < F.max("run").over(same_seed))
    )
    met = staged(met.where("settled or shared and (known or varied)").select("id", "at", "known"))
    ends = met.where("not known").groupBy("id").agg(F.collect_list("at").alias("runs"))
    windows = docs.join(ends, "id").select("id", "text", "runs").mapInArrow(_windows(least), StructType([StructField("window", LongType()), *place]))
    settled = F.col("window").isNull()
    same_window = Window.partitionBy(F.coalesce("window", spread))
    extended = windows.withColumn("known", settled | (F.col("id") > F.min("id").over(same_window)))
    return met.where("known").select("id", "at").unionByName(extended.where("known").select("id", "at"))


def cut_texts(texts: pa.Array, runs: pa.Array, least: int) -> pa.Array:
    """Each text without the words that its runs of windows cover, and what was cut."""
    words = words_of(texts)
    of, start, count = _by_text(runs, texts, words.first)
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count - 1 + least, -1)
    gone = np.cumsum(change[:-1]) > 0
    n_removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
    kept, passages = texts.cast(pa.large_binary()).to_pylist(), [[] for _ in range(len(texts))]
    for i in np.flatnonzero(n_removed):
        low, high = words.first[i], words.first[i + 1]
        edges = np.flatnonzero(np.diff(np.r_[False, gone[low:high], False]))
        text, offset, at, pieces = kept[i], words.offsets[i], 0, []
        for a, b in zip(edges[::2], edges[1::2]):
            passages[i].append({"start": int(a), "length": int(b - a)})
            pieces.append(text[at : words.start[low + a] - offset])
            at = words.start[low + b] - offset if low + b < high else len(text)
        kept[i] = b"".join([*pieces, text[at:]])
    return pa.StructArray.from_arrays(
        [
            pa.array(kept, pa.binary()).cast(pa.string()),
            pa.array(words.counts()),
            pa.array(n_removed),
            pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
        ],
        ["kept_text", "n_words", "n_removed", "passages"],
    )


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least: int = 13, result_col: str = "repeats"
) -> DataFrame:
    """``docs`` with a struct ``result_col``: kept_text, n_words, n_removed and passages.

    A word is removed if ``least`` (6 to 20) consecutive words around it are also in a
    document with a smaller id; comparisons are exact up to 64-bit hashes and made on the
    texts as given, not on what is left.  ``passages`` are the removed spans (first word and
    number of words), each as long as it can be.  ``kept_text`` is the rest of the text with
    its own white space.

    A null text has no words and stays null; short and blank texts stay as they are.  Rows
    with a null id are left alone and remove nothing.  Rows with equal ids count as one
    document, so they keep what only they share, but each is cut by itself.  Other columns
    pass through, but one named ``result_col`` is replaced; an empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = repeated_runs(texts, least).groupBy("id").agg(F.collect_list("at").alias("__runs")).withColumnRenamed("id", "__id")

    @F.arrow_udf("kept_text string, n_words long, n_removed long, passages array<struct<start:long,length:long>>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, runs], ["text", "runs"])
        parts = [cut_texts(part.column(0), part.column(1), least) for part in chunks(batch, "text")]
        return pa.concat_arrays(parts)

    joined = docs.join(runs, F.col(id_col) == F.col("__id"), "left")
    return joined.withColumn(result_col, cut.asNondeterministic()(F.col(text_col), F.col("__runs"))).drop("__id", "__runs")
