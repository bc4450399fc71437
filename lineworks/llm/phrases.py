"""Fixed phrases of each language, grown word by word from the most promising beginnings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.staging import staged
from lineworks.llm.words import CHUNK_BYTES, chunks, words_of

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(10, 14)]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[9, 32]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
MOST_WORDS = 4
ROWS = 1 << 16
SPACE, TAB = pa.scalar(" ", pa.large_string()), pa.scalar("\t", pa.large_string())


def cut_long(part: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts and languages of ``part``; one text above the chunk size is cut where a piece ends."""
    texts, langs = part.column("text"), part.column("lang")
    if len(part) > 1 or pc.binary_length(texts)[0].as_py() <= CHUNK_BYTES:
        yield texts, langs
        return
    data = np.frombuffer(texts[0].as_buffer(), np.uint8)
    begin = 0
    for at in [*range(CHUNK_BYTES, len(data), CHUNK_BYTES), len(data)]:
        breaks = np.flatnonzero(IS_BREAK[data[at - CHUNK_BYTES : at]]) if at < len(data) else [CHUNK_BYTES - 1]
        end = min(len(data), at - CHUNK_BYTES + int(breaks[-1]) + 1) if len(breaks) else begin
        if end > begin:
            yield pa.array([data[begin:end].tobytes().decode()], pa.large_string()), langs
            begin = end


def dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys numbered from 0 in order of appearance, and the key of each number."""
    coded = pa.array(keys).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy()


class Running:
    """The lowered words of some texts in a row, and how far phrases from each may reach."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        found = words_of(texts, IS_GAP)
        size = found.end - found.start
        offsets = pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int64))
        letters = pa.py_buffer(LOWERED[found.data[~IS_GAP[found.data]]])
        words = pa.Array.from_buffers(pa.large_string(), len(size), [None, offsets, letters]).dictionary_encode()
        self.word, self.vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
        langs = langs.cast(pa.large_string()).dictionary_encode()
        self.langs = langs.dictionary
        text = np.repeat(np.arange(len(texts)), found.counts())
        self.lang = langs.indices.to_numpy()[text].astype(np.int64)
        piece = np.cumsum(IS_BREAK[found.data])[found.start] if len(size) else text
        last = np.flatnonzero(np.append((np.diff(piece) != 0) | (np.diff(text) != 0), True)[: len(size)])
        self.reach = last[np.searchsorted(last, np.arange(len(size)))] - np.arange(len(size)) + 1

    def phrases(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """The phrases of ``size`` words from ``starts`` on: which one each is, their languages and texts."""
        most = max(1, len(self.vocabulary))
        which, keys = dense(self.lang[starts] * most + self.word[starts])
        lang, text = keys // most, self.vocabulary.take(pa.array(keys % most))
        for more in range(1, size):
            which, keys = dense(which * most + self.word[starts + more])
            before = pa.array(keys // most)
            text = pc.binary_join_element_wise(text.take(before), self.vocabulary.take(pa.array(keys % most)), SPACE)
            lang = lang[before.to_numpy()]
        return which, self.langs.take(pa.array(lang)), text

    def among(self, starts: np.ndarray, size: int, wanted: pa.Array) -> np.ndarray:
        """Those of ``starts`` at which one of the ``wanted`` phrases (language, tab, text) of ``size`` words begins."""
        starts = starts[self.reach[starts] >= size]
        if not len(starts) or not len(wanted):
            return starts[:0]
        which, lang, text = self.phrases(starts, size)
        return starts[pc.is_in(pc.binary_join_element_wise(lang, text, TAB), wanted).to_numpy(zero_copy_only=False)[which]]

    def count(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """How often each phrase of ``size`` words begins at one of ``starts``."""
        which, lang, text = self.phrases(starts, size)
        return count_rows(lang, text, np.bincount(which, minlength=len(text)))

    def around(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin that have one more word before or after those at ``starts``."""
        starts = np.union1d(starts, starts[starts > 0] - 1)
        return starts[self.reach[starts] >= size]


def count_rows(lang: pa.Array, text: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """Frequencies of phrases, each named by its language, a tab and its text: one key groups faster than two."""
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, text, TAB), pa.array(n)], ["key", "n"])


def counted(docs: DataFrame, count: Callable[[Running], Iterator[pa.RecordBatch]], least: int) -> DataFrame:
    """The phrases that ``count`` finds in the texts, with their frequencies, if these are ``least`` or more."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                for texts, langs in cut_long(part):
                    for rows in count(Running(texts, langs)):
                        for i in range(0, len(rows), ROWS):
                            yield rows.slice(i, ROWS).cast(sent)

    sent = pa.schema([("key", pa.string()), ("n", pa.int64())])
    total = docs.mapInArrow(found, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return with_names(total.where((F.col("n") >= least) | F.endswith("key", F.lit("\t"))))


def with_names(keys: DataFrame) -> DataFrame:
    """Rows with ``key`` (language, tab, text) as ``lang``, ``phrase``, its ``size`` in words and the other columns."""
    phrase = F.substring_index("key", "\t", -1)
    named = keys.select(F.expr("left(key, length(key) - length(substring_index(key, '\t', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "*").drop("key")
    size = F.when(F.col("phrase") == "", 0).otherwise(F.regexp_count("phrase", F.lit(" ")) + 1)
    return named.select("lang", "phrase", size.alias("size"), *named.columns[2:])


def short_phrases(running: Running) -> Iterator[pa.RecordBatch]:
    """Counts of all single words and pairs; phrases of no words count the words of a language."""
    all_words = np.arange(len(running.word))
    yield running.count(all_words, 1)
    yield running.count(all_words[running.reach > 1], 2)
    totals = np.bincount(running.lang, minlength=len(running.langs))
    yield count_rows(running.langs, pa.array([""] * len(totals), pa.large_string()), totals)


def longer_phrases(pairs: pa.Array, triples: pa.Array) -> Callable[[Running], Iterator[pa.RecordBatch]]:
    """A count of all phrases that are one word longer than one of ``pairs`` or ``triples``."""
    starts_of_triples = pc.unique(pc.replace_substring_regex(triples, " [^ ]*$", ""))
    either = pc.unique(pa.concat_arrays([pairs, starts_of_triples]))
    words = pc.unique(pc.list_flatten(pc.split_pattern(pc.replace_substring_regex(either, r"^.*\t", ""), " ")))

    def count(running: Running) -> Iterator[pa.RecordBatch]:
        known = np.append(pc.is_in(running.vocabulary, words).to_numpy(zero_copy_only=False)[running.word], False)
        begun = running.among(np.flatnonzero(known[:-1] & known[1:]), 2, either)
        yield running.count(running.around(running.among(begun, 2, pairs), 3), 3)
        begun = running.among(begun, 2, starts_of_triples)
        yield running.count(running.around(running.among(begun, 3, triples), 4), 4)

    return count


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r``, ``score`` of their lowest-scoring cut, and ``bound``.

    A phrase of n occurrences that is cut into parts of l and r scores 2000000 * n / (l + r),
    rounded down.  No phrase that begins like this one occurs more often, its part after the
    first word no less often than itself; so none scores above ``bound``, which puts n for r at
    the first cut.  Phrases with a part that is not in ``known`` are left out.
    """
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    part = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = cuts.join(part.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"])
    share = "cast(2000000 * cast(n as decimal(20, 0)) div cast({} as decimal(20, 0)) as long)"
    cuts = cuts.withColumn("score", F.expr(share.format("l + r")))
    bound = F.max(F.when(F.col("cut") == 1, F.expr(share.format("l + n")))).alias("bound")
    best = cuts.groupBy("lang", "phrase", "size", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"), bound, F.count("*").alias("cuts"))
    return best.where("cuts = size - 1").select("lang", "phrase", "size", "n", "best.l", "best.r", "best.score", "bound")


def with_surroundings(phrases: DataFrame, longer: DataFrame, grown: DataFrame) -> DataFrame:
    """``phrases`` with ``around``, the most frequent phrase one word longer, and whether that is known (``grown``)."""
    ends = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', size - 1)"))
    around = longer.select("lang", F.explode(ends).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    known = phrases.join(around, ["lang", "phrase"], "left").join(grown.withColumn("grown", F.lit(True)), ["lang", "phrase"], "left")
    return known.withColumns(
        {"around": F.coalesce("around", F.lit(0)), "grown": F.col("grown").isNotNull() | (F.col("size") == MOST_WORDS)}
    )


def leading(rows: DataFrame, order: list[Column], most: int, parts: int = 64) -> DataFrame:
    """The first ``most`` rows of each language with their ``rank``; no task orders all rows of one."""
    spread = rows.withColumn("__part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    some = spread.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "__part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = some.drop("__part").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= most)


def mine_phrases(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    top: int = 2000,
    least: int = 30,
    covered_percent: int = 80,
    batch: int = 1 << 18,
) -> DataFrame:
    """The ``top`` best-scoring phrases of 2 to 4 words of each language, with ``rank`` from 1.

    Texts are parted at ``.,;:!?`` and line breaks, their pieces at spaces and tabs; only A-Z
    are lowered.  A phrase counts if it occurs ``least`` times.  It falls out if a phrase with
    one or two more words around it occurs at least ``covered_percent`` percent as often.  What
    remains is ranked by ``score`` (see ``scored``), frequency ``a`` and text; ``l`` and ``r``
    are the frequencies of the parts at the cut, ``n`` the words of the language.

    Words and pairs are counted first.  Then the phrases whose beginnings promise the highest
    scores are grown by a word on either side, best first, in rounds that read the texts
    again.  It ends when no beginning left promises the score that the last of the ``top``
    remaining phrases has.  A round grows ``batch`` phrases at most, the only ones that pass
    through the driver; more of them mean more rounds.

    A null text has no words, a null language is ``und``, and other columns play no part.  An
    empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    short = staged(counted(docs, short_phrases, least))
    pairs = staged(scored(short.where("size = 2"), short))
    longer, grown = short.where("size > 2"), short.where("size > 2").select("lang", "phrase")
    width = 4 * top
    while True:
        phrases = staged(with_surroundings(pairs.unionByName(scored(longer, short.unionByName(longer))), longer, grown))
        remaining = phrases.where(F.col("grown") & (100 * F.col("around") < covered_percent * F.col("n")))
        best = leading(remaining, [F.desc("score"), F.desc("n"), F.asc("phrase")], top)
        last = best.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        promising = phrases.where("not grown").join(last, "lang", "left").where("last is null or bound >= last")
        chosen = leading(promising, [F.desc("bound"), F.asc("phrase")], width).orderBy("rank", "lang").limit(batch)
        chosen = chosen.select("size", F.concat_ws("\t", "lang", "phrase").alias("key")).toArrow()
        if not len(chosen):
            break
        keys, size = chosen.column("key").combine_chunks().cast(pa.large_string()), chosen.column("size").combine_chunks()
        triples = keys.filter(pc.equal(size, MOST_WORDS - 1))
        # a phrase of four words also needs the count of its last three
        pairs_in = pc.replace_substring_regex(triples, r"(\t)[^ \t]* ([^\t]*)$", r"\1\2")
        doubles = pc.unique(pa.concat_arrays([keys.filter(pc.equal(size, 2)), pairs_in]))
        longer = staged(longer.unionByName(counted(docs, longer_phrases(doubles, triples), least)).distinct())
        done = docs.sparkSession.createDataFrame(pa.table({"key": pa.concat_arrays([doubles, triples]).cast(pa.string())}))
        grown = staged(grown.unionByName(with_names(done).drop("size")).distinct())
        width *= 2
    totals = short.where("size = 0").select("lang", F.col("n").alias("total"))
    columns = ["lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"]
    return best.join(totals, "lang").select(columns)
