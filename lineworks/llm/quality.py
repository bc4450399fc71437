"""Quality rules: word statistics and repeated passages found with a suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.words import CHUNK_BYTES, Spans, words_of

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
SPACES_AND_TAILS = SPACES + bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a character
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_repeats", "longest_repeat", "n_passage_words")


def suffix_ranks(codes: np.ndarray) -> np.ndarray:
    """The rank of each suffix among all of them: the inverse of the suffix array.

    Suffixes are ranked by their first 1, 2, 4, ... codes until no two are equal.  A rank is
    the number of suffixes that sort before; equal prefixes share one.  Each doubling sorts
    only the suffixes that are not yet told apart.
    """
    n = len(codes)
    _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[inverse]
    open_ = np.flatnonzero(counts[inverse] > 1)
    step = 1
    while len(open_):
        follow = np.full(len(open_), -1)
        inside = open_ + step < n
        follow[inside] = rank[open_[inside] + step]
        key = rank[open_] * (n + 1) + follow + 1
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        old = rank[open_]
        at = np.arange(len(open_))
        new_key = np.r_[True, key[1:] != key[:-1]]
        new_old = np.r_[True, old[1:] != old[:-1]]
        first_of_key = np.maximum.accumulate(np.where(new_key, at, 0))
        first_of_old = np.maximum.accumulate(np.where(new_old, at, 0))
        rank[open_] = old + first_of_key - first_of_old
        alone = new_key & np.r_[new_key[1:], True]
        open_ = open_[~alone]
        step *= 2
    return rank


def repeats(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the repeated passages of ``least`` codes or more.

    Neighbours in the suffix array and their longest common prefixes (LCP) give the LCP
    intervals.  The innermost interval around a suffix is as long as the larger of its two
    LCPs and is the longest repeat that begins there; outer intervals are prefixes of it.
    """
    n = len(codes)
    order = np.empty(n, np.int64)
    order[suffix_ranks(codes)] = np.arange(n)
    spans = Spans(codes)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(np.maximum(a, b) + least <= n)
    near = near[spans.hashes(a[near], a[near] + least) == spans.hashes(b[near], b[near] + least)]
    a, b = a[near], b[near]
    common = np.full(len(near), least)
    for k in range(n.bit_length() - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + common + (1 << k) <= n)
        x, y = a[inside] + common[inside], b[inside] + common[inside]
        common[inside[spans.hashes(x, x + (1 << k)) == spans.hashes(y, y + (1 << k))]] += 1 << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    start = np.flatnonzero(longest >= least)
    return start, longest[start]


def covered_words(start: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, whose words begin at ``first``: how many lie in one of the passages."""
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    return np.diff(np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)][first])


def repetition(texts: pa.Array, least: int, passage: int) -> tuple[np.ndarray, ...]:
    """Per text: words, those in repeats, maximal repeats' places, the longest, words in long ones."""
    words = words_of(texts)
    counts = words.counts()
    n, of = len(words.start), np.repeat(np.arange(len(counts)), counts)
    if not n:
        zeros = np.zeros(len(counts), np.int64)
        return counts, zeros, zeros, zeros, zeros
    # Codes that differ between texts keep every repeat within its text.
    codes = words.hashes() + of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    start, length = repeats(codes, least)
    # One that begins a word after an equally ending one is its tail, so isn't maximal.
    maximal = np.r_[True, (start[1:] != start[:-1] + 1) | (length[1:] + 1 != length[:-1])][: len(start)]
    longest = np.zeros(len(counts), np.int64)
    np.maximum.at(longest, of[start], length)
    long = length >= passage
    return (
        counts,
        covered_words(start, length, words.first),
        np.bincount(of[start[maximal]], minlength=len(counts)),
        longest,
        covered_words(start[long], length[long], words.first),
    )


def line_and_character_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (
        len(text.translate(None, SPACES_AND_TAILS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def text_statistics(text: Column, least: int, passage: int) -> Column:
    """A struct of the ``FIELDS`` of each text, computed in Arrow batches."""

    @F.arrow_udf(", ".join(f"{name} long" for name in FIELDS))
    def statistics(texts: pa.Array) -> pa.Array:
        texts, parts, i = texts.cast(pa.large_binary()).fill_null(b""), [], 0
        ends = np.cumsum([len(x) for x in texts.to_pylist()])
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + CHUNK_BYTES, "right")))
            part = texts.slice(i, j - i)
            counts = np.array([line_and_character_counts(t) for t in part.to_pylist()], np.int64)
            n_words, *repeated = repetition(part, least, passage)
            parts.append(np.column_stack([n_words, counts, *repeated]))
            i = j
        table = np.concatenate(parts) if parts else np.empty((0, len(FIELDS)), np.int64)
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], list(FIELDS))

    return statistics.asNondeterministic()(text)  # so that filters on its fields don't run it again


def judge_quality(
    docs: DataFrame,
    *,
    text_col: str = "text",
    least_words: int = 10,
    most_repeated: float = 0.2,
    repeat_words: int = 5,
    passage_words: int = 10,
    most_in_passages: float = 0.15,
    most_longest: int = 50,
    result_col: str = "quality",
) -> DataFrame:
    """``docs`` with a struct ``result_col``: the text's statistics, base_failed and kept.

    Passages of ``repeat_words`` words or more that occur twice or more in a text are
    repeats.  A text fails the base rules with fewer than ``least_words`` words or more
    than ``most_repeated`` of its words in repeats.  One that passes them is still rejected
    if passages of ``passage_words`` words or more that occur again hold more than
    ``most_in_passages`` of its words, as scattered set phrases never do, or if the longest
    has more than ``most_longest``.

    Null, empty and blank texts have no words, so they fail.  Each text is judged alone and
    whole: equal rows get equal results, and nothing is shuffled.  Other columns pass
    through unchanged, but one named ``result_col`` is replaced; an empty table gives an
    empty result.  A text takes about 200 bytes of memory for each of its words.
    """
    s = F.col("__statistics")
    failed = (s.n_words < least_words) | (s.n_repeat_words > most_repeated * s.n_words)
    kept = ~failed & (s.n_passage_words <= most_in_passages * s.n_words) & (s.longest_repeat <= most_longest)
    return (
        docs.withColumn("__statistics", text_statistics(F.col(text_col), repeat_words, passage_words))
        .withColumn(result_col, F.struct(*[s[name].alias(name) for name in FIELDS], failed.alias("base_failed"), kept.alias("kept")))
        .drop("__statistics")
    )
