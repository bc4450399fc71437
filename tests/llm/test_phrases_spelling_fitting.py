"""Phrases, spelling variants and best-fit packing against plain-Python versions on rows made up here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineworks.llm.fitting import best_fit, fit_documents
from lineworks.llm.phrases import mine_phrases
from lineworks.llm.queries import fitted_sequences, fixed_phrases
from lineworks.llm.spelling import count_words, spelling_variants

COLUMNS = "doc_id long, text string, lang string, phrase string, word string, n int, rank int, length int"


def made_up_texts() -> list[str | None]:
    """Invented texts in which some words often stand together; long, empty and odd ones too."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(25)] + ["Été", "ß", "THE", "a-b", "wide space"]
    fixed = ["united w1 of THE", "w2 w3", "new york city", "a a a a a"]
    texts: list[str | None] = [None, "", " \t ", ".;.", "one", "x" * 3000]
    for _ in range(80):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.choice([3, 30, 90]))]
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", " ", ". ", "\n", ","]) for p in parts))
    return [*texts, texts[10], texts[10], "w4 w5 " * 200_000]


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en", None, "de", "e\tn x"]
    rows = [(i, t, langs[i % 4], "p", None, 1, 2, 3) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "null id w2 w3", "en", None, None, None, None, None)], COLUMNS).repartition(4)


def plain_phrases(rows, top: int, least: int) -> dict:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            for k in range(1, 5):
                counts[lang].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = {}
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        inner = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i : i + k]]}
        found = []
        for p in candidates.keys() - inner:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (p.decode(), -a, left, right, total[lang], -score)
    return out


@pytest.mark.parametrize(("top", "least", "batch"), [(2000, 30, 1 << 18), (6, 4, 25)])
def test_phrases_match_plain_counts(spark, docs, top, least, batch):
    got = mine_phrases(docs, top=top, least=least, batch=batch).collect()
    want = plain_phrases([(r.lang if r.lang is not None else "und", r.text) for r in docs.collect()], top, least)
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == want and len(got) == len(want) > 10


def test_phrases_of_an_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], COLUMNS)).count() == 0


def plain_variants(vocabulary: dict[str, int]) -> dict:
    near = defaultdict(set)
    for a in vocabulary:
        for i in range(len(a) + 1):
            near[a[:i], a[i + 1 :], len(a)].add(a)  # equal but for one letter
            near[a].add(a)
    alike = {a: {b for i in range(len(a)) for b in near[a[:i], a[i + 1 :], len(a)]} - {a} for a in vocabulary}
    for a in vocabulary:
        for i in range(len(a)):
            if (b := a[:i] + a[i + 1 :]) in vocabulary:
                alike[a].add(b)
                alike[b].add(a)
    best = {a: min(bs, key=lambda b: (-vocabulary[b], b)) for a, bs in alike.items() if bs}
    form = {a: b for a, b in best.items() if vocabulary[b] >= 2 * vocabulary[a]}
    out = {}
    for a, n in vocabulary.items():
        root = a
        while root in form:
            root = form[root]
        out[a] = (form.get(a), root, n, len(alike[a]), vocabulary[form[a]] if a in form else None)
    return out


def test_variants_match_all_edits(spark):
    rng = random.Random(5)
    vocabulary = {"".join(rng.choices("abé", k=rng.randint(1, 9))): rng.choice([3, 3, 6, 7, 50, 200]) for _ in range(1500)}
    long = "very" * 3000  # as long as a text without spaces may give
    vocabulary |= {long: 9, long + "y": 3, "x" + long[1:]: 4, "aaaaaa": 1, "aaaaa": 2, "aaaa": 4, "ab𝄞de": 8, "ab𝄞d": 1}
    rows = [*vocabulary.items(), (None, 4), ("nothing", None)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(3)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain_variants(vocabulary)
    assert len(got) == len(vocabulary)
    assert spelling_variants(spark.createDataFrame([], "word string, n int")).count() == 0


def test_words_are_runs_of_latin_letters(spark, docs):
    texts = ["Straße straße STRAßE, naïve-naïve; naïve", "naïvé1naïvé2naïvé абвгде абвгде абвгде", None, ""]
    got = count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: r.n for r in got} == {"straße": 3, "naïve": 3, "naïvé": 3}


@pytest.mark.parametrize(("room", "pieces"), [(10, 60), (12, 5000), (2048, 400), (2048, 3_000_000), (5, 0)])
def test_best_fit_fills_sequences_without_gaps(room, pieces):
    rng = np.random.default_rng(room + pieces)
    demand = np.bincount(np.clip((rng.pareto(1.2, pieces) * room / 6).astype(int), 1, room), minlength=room + 1)[1:]
    plan = best_fit(demand)
    filled = np.zeros(plan.opened, np.int64)
    tokens, large = int((demand * np.arange(1, room + 1)).sum()), np.zeros(plan.opened, np.int64)
    for size in range(room, 0, -1):  # the order in which sequences are filled
        places = plan.places.get(size, [])
        ranks = [*[p[0] for p in places], int(demand[size - 1])]
        assert ranks[0] == 0 or not places
        for (rank, first, each, offset), after in zip(places, ranks[1:]):
            own = slice(first, first + (after - rank) // each)
            assert (filled[own] == offset).all() and (after - rank) % each == 0
            filled[own] += each * size
            large[own] += each * (3 * size > room)
    assert filled.max(initial=0) <= room and large.max(initial=0) <= 2
    assert plan.opened <= 1.03 * tokens / room + 2


def test_documents_stay_whole_if_they_fit(spark, docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    some = docs.where("doc_id < 40 or doc_id is null")
    pieces = fit_documents(some, length=64).collect()
    texts = Counter(tuple([*plain.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in some.collect())
    whole, ends = defaultdict(list), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
        assert p.length == 64 or p.piece == 0
        assert (len(p.ids), zlib.crc32(p.ids)) == (4 * p.length, p.ids_crc32)
        whole[p.doc_id].append((p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist()))
    assert max(ends.values()) <= 64 and sum(ends.values()) == sum(len(t) * n for t, n in texts.items())
    for parts in whole.values():
        parts.sort()
        assert [(i, sum(len(ids) for _, _, ids in parts[:i])) for i in range(len(parts))] == [p[:2] for p in parts]
        assert texts[tuple(x for _, _, ids in parts for x in ids)] > 0
    assert fit_documents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_named_jobs_return_their_columns(spark, tables_dir):
    fitted, phrases = fitted_sequences(spark, tables_dir), fixed_phrases(spark, tables_dir)
    assert fitted.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert phrases.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    tokens = fitted.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert tokens.agg(F.max("n")).first()[0] <= 2048 and phrases.count() > 0
