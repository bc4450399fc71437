"""Group spelling variants: words of a vocabulary that are one edit apart."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.staging import staged

LETTERS = "[A-Za-zÀ-ÿ]+"
FAR = 2  # stands for every distance above one edit


def count_words(docs: DataFrame, *, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough.

    A word is a maximal run of Latin letters (A to Z and U+00C0 to U+00FF), of which only A
    to Z are lowered.  A null or empty text has none.
    """
    lowered = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(f"({LETTERS})"))).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class SortedWords:
    """Sorted words, group by group, searched with one edit matrix for each query word.

    Row d of the matrix compares the first d letters of a listed word with the query.  Words
    that follow each other share the rows of their common prefix, so a row is worked out once
    for the whole range of words with that prefix, and only the three cells next to the
    diagonal can hold one edit or none.  A range is skipped when none of them does.  The rows
    of many queries are worked out together.
    """

    def __init__(self, words: list[str], group_first: np.ndarray):
        """``group_first``: for each word the position of the first word of its group."""
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.end = np.cumsum(self.size)
        self.begin = self.end - self.size
        self.group_first = group_first
        self.group_end = np.searchsorted(group_first, group_first, "right")
        self.shared = self.shared_prefixes()

    def letter(self, word: np.ndarray, at: int) -> np.ndarray:
        """The letter of each word at a position; 0 after its end, 1 before its start."""
        if at < 0:
            return np.ones(len(word), np.uint32)
        inside = self.size[word] > at
        return np.where(inside, self.codes[np.where(inside, self.begin[word] + at, 0)], 0).astype(np.uint32)

    def shared_prefixes(self) -> np.ndarray:
        """Letters that each word shares with the one before; -1 for the first of a group."""
        shared = np.where(self.group_first == np.arange(len(self.size)), -1, 0)
        same, at = np.flatnonzero(shared == 0), 0
        while len(same):
            letter = self.letter(same, at)
            same = same[(letter == self.letter(same - 1, at)) & (letter > 0)]
            at += 1
            shared[same] = at
        return shared

    def one_edit(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) of positions in one group that differ by exactly one edit."""
        query, low, high = queries, self.group_first[queries], self.group_end[queries]
        behind, level, ahead = (np.full(len(query), d, np.int8) for d in (FAR, 0, 1))
        steps = np.sort(self.shared)
        found, known, at = [], -1, 0
        while len(query):
            count = int(np.searchsorted(steps, at, "right"))
            if count != known:
                starts, known = np.append(np.flatnonzero(self.shared <= at), len(self.size)), count
            first = np.searchsorted(starts, low)
            each = np.searchsorted(starts, high) - first
            parent = np.repeat(np.arange(len(query)), each)
            child = first[parent] + np.arange(len(parent)) - np.repeat(np.cumsum(each) - each, each)
            query, low, high = query[parent], starts[child], starts[child + 1]
            behind, level, ahead = behind[parent], level[parent], ahead[parent]
            letter = self.letter(low, at)
            over = self.size[query] - at
            ended = letter == 0
            edits = np.select([over == -1, over == 0, over == 1], [behind, level, ahead], FAR)
            hit = ended & (edits == 1)
            found.append((query[hit], low[hit]))
            behind = np.minimum(behind + (self.letter(query, at - 1) != letter), level + 1)
            level = np.minimum(np.minimum(level + (self.letter(query, at) != letter), ahead + 1), behind + 1)
            ahead = np.minimum(ahead + (self.letter(query, at + 1) != letter), level + 1)
            near = ~ended & (np.minimum(np.minimum(behind, level), ahead) < FAR)
            query, low, high = query[near], low[near], high[near]
            behind, level, ahead = (np.minimum(d[near], FAR).astype(np.int8) for d in (behind, level, ahead))
            at += 1
        return tuple(map(np.concatenate, zip(*found))) if found else (queries[:0], queries[:0])

    def same_end(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the last ``length`` letters of two words are equal."""
        same = np.ones(len(a), bool)
        for back in range(1, length + 1):
            same[same] = self.codes[self.end[a[same]] - back] == self.codes[self.end[b[same]] - back]
        return same


def near_words(block: pa.Table, slice_size: int = 4096) -> pa.RecordBatch:
    """For each word of the groups in ``block``: how many near words it has there, and the best."""
    keys, n = block.column("key").combine_chunks(), block.column("n").to_numpy()
    part = keys.dictionary_encode().indices.to_numpy()
    changes = np.append(0, np.flatnonzero(np.diff(part)) + 1)
    first = changes[np.searchsorted(changes, np.arange(len(part)), "right") - 1]
    spelled = block.column("spelled").to_pylist()
    listed = SortedWords(spelled, first)
    shorter, turned = block.column("shorter").to_numpy(), block.column("turned").to_numpy()
    queries = np.flatnonzero((listed.size == shorter) & (listed.group_end - first > 1))
    pairs = [listed.one_edit(queries[i : i + slice_size]) for i in range(0, len(queries), slice_size)]
    a, b = map(np.concatenate, zip(*pairs)) if pairs else (queries, queries)
    keep = np.ones(len(a), bool)
    for half in np.unique(shorter[a[turned[a]]] // 2):
        own = np.flatnonzero(turned[a] & (shorter[a] // 2 == half))
        keep[own] = ~listed.same_end(a[own], b[own], int(half))
    a, b = a[keep], b[keep]
    longer = listed.size[b] > listed.size[a]
    a, b = np.append(a, b[longer]), np.append(b, a[longer])
    words = pa.array([w[::-1] if t else w for w, t in zip(spelled, turned)], pa.string())
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    of, at, count = np.unique(a, return_index=True, return_counts=True)
    best = b[at]
    columns = [words.take(pa.array(of)), pa.array(count), words.take(pa.array(best)), pa.array(n[best])]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[pa.Table]:
    """Consecutive rows in blocks of about ``rows``, cut only where the key changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            key = table.column("key")
            last = pc.index(key, key[-1]).as_py()
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def near_in_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` from parts of the near words of each word.

    Two words one edit apart share the first half of the shorter one or, if the edit lies in
    that half, the rest from the end on.  So each word is listed under its halves, as the
    shorter word and as the longer one, and turned around for the second half; the lists are
    searched each for itself.  A pair is found in exactly one of them.
    """
    length = F.length("word")
    both = F.explode(F.array(length, length - 1)).alias("shorter")
    listed = vocabulary.select("word", "n", both).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    spelled = F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word"))
    common = F.when(F.col("turned"), F.col("shorter") - half).otherwise(half)
    listed = listed.select(spelled.alias("spelled"), "n", "shorter", "turned", common.alias("common"))
    key = F.concat_ws(" ", "shorter", "turned", F.substring("spelled", F.lit(1), F.col("common")))
    listed = listed.select(key.alias("key"), "spelled", "n", "shorter", "turned")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(near_words, whole_groups(batches))

    ordered = listed.repartition("key").sortWithinPartitions("key", "spelled")
    return ordered.mapInArrow(search, "word string, n_near long, form string, form_n long")


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """The words of a vocabulary with their usual spelling: word, form, root, n, n_near, form_n.

    ``vocabulary`` has distinct words (``word``) and their frequencies (``n``).  Words are near
    if one inserted, deleted or replaced code point parts them; ``n_near`` counts them.  The
    ``form`` of a word is its most frequent near word (of equals, the first in code-point
    order) if that one is at least twice as frequent, else null.  ``root`` is where the forms
    lead in the end, the word itself if it has none.

    Rows with a null word or frequency are left out; an empty vocabulary gives an empty result.
    Words of any length are compared whole; the empty word is near to words of one letter.
    """
    vocabulary = vocabulary.select("word", F.col("n").cast("long")).dropna()
    parts = near_in_vocabulary(vocabulary).withColumn("n", F.lit(None).cast("long"))
    alone = vocabulary.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"), "n")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    joined = parts.unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    usual = -F.col("best.less") >= 2 * F.col("n")
    words = staged(
        joined.select(
            "word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
        )
    )
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; frequencies double at each step, so they are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    found = words.join(roots.drop("moved"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
