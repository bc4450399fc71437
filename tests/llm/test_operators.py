"""The training-data operators against plain-Python versions on small rows made up here."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lineworks.llm.chat import Turn, escaped, format_conversations, locate_turns, read_turns, render_turns, unescaped
from lineworks.llm.components import connected_components
from lineworks.llm.licenses import scan_licenses
from lineworks.llm.license_texts import LICENSES
from lineworks.llm.mixing import mix_sources, repeated
from lineworks.llm.packing import cutting_stock, pack_documents, token_ids
from lineworks.llm.quality import judge_quality, repeats
from lineworks.llm.sharding import assign_shards, permuted
from lineworks.llm.simhash import BITS, GrayIndex, group_labels, grouped, near_copies
from lineworks.llm.substrings import remove_repeated_passages
from lineworks.llm.toxicity import learn_weights, toxicity
from lineworks.llm.vectors import near_vectors

DOCS = "doc_id long, text string, source string, extra string, mix string, quality string, seed int"


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, shared passages, odd white space, long and empty ones."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "ß", "THE", "a#b", "x|y"]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts: list[str | None] = [None, "", " \n\t ", "one", "a b", "a a a a a a a a a a a a a a a a a a"]
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([5, 14, 40, 200]))
        if i % 4 == 0:
            words[len(words) // 2 : len(words) // 2] = passage.split()[i % 7 : 30 + i % 7]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += [texts[10], texts[10], texts[11] + " tail", "long " * 5000, " wide space stays\u0085one"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", None, "m", "q", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "null id of a row with some words", "s1", "e", None, None, None)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_quality_counts_repeats_like_a_plain_count(docs, nothing):
    for row in judge_quality(docs).collect():
        w, q = words(row.text), row["quality"]
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (row.text or "").encode().split(b"\n") if x.split()]
        assert (q.n_words, q.n_repeat_words, q.n_dup_lines) == (len(w), len(covered), len(lines) - len(set(lines)))
        assert q.word_chars == sum(len(x.decode()) for x in w)
        assert q.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (q.base_failed and q.kept)
    assert judge_quality(nothing).count() == 0


def test_longest_repeat_is_limited(spark):
    rng = random.Random(1)
    passage, rest = (" ".join(str(rng.random()) for _ in range(n)) for n in (110, 2000))
    df = spark.createDataFrame([(1, f"{passage} {rest} {passage}"), (2, rest)], "doc_id long, text string")
    assert {r.doc_id: (r["quality"].kept, r["quality"].longest_repeat) for r in judge_quality(df).collect()} == {1: (False, 110), 2: (True, 0)}


def test_long_passages_that_return_are_rejected(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=9))
    phrase, passage = (" ".join(word() for _ in range(n)) for n in (6, 14))
    mixed = lambda part, times: " ".join(f"{part} {' '.join(word() for _ in range(150 // times))}" for _ in range(times))
    rows = [(1, mixed(passage, 2)), (2, mixed(phrase, 4)), (3, mixed(passage, 1))]  # 28, 24 and no words in repeats
    got = {r.doc_id: r["quality"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: (q.n_repeat_words, q.base_failed, q.kept) for i, q in got.items()} == {1: (28, False, False), 2: (24, False, True), 3: (0, False, True)}


def test_memory_of_a_long_repetitive_text_is_limited():
    tracemalloc.start()
    start, length = repeats(np.ones(400_000, np.uint64), 5)
    assert (len(start), length.max()) == (399_996, 399_999) and tracemalloc.get_traced_memory()[1] < 200 * 400_000
    tracemalloc.stop()


def test_repeated_passages_match_brute_force(docs, nothing):
    rows = sorted((r for r in docs.collect() if r.doc_id is not None), key=lambda r: r.doc_id)
    first: dict[tuple, int] = {}
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), r.doc_id)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows) + 1 and set(docs.columns) < set(got[0].asDict())
    removed = 0
    for r in rows:
        w, cut = words(r.text), got[r.doc_id]["repeats"]
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < r.doc_id for k in range(13)}
        assert words(cut.kept_text) == [x for i, x in enumerate(w) if i not in gone]
        assert (cut.n_words, cut.n_removed) == (len(w), len(gone)) == (len(w), sum(p.length for p in cut.passages))
        removed += len(gone)
        assert gone or cut.kept_text == (r.text or "") or r.text is None
    assert removed > 100
    assert remove_repeated_passages(nothing).count() == 0


def plain_fingerprint(text: str | None) -> int:
    w = words(text.translate({c: c + 32 for c in range(65, 91)}) if text else "")
    shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def test_near_copies_match_brute_force(docs, nothing):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    component = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            component[i] = min(component[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert {i: (got[i].fingerprint % (1 << 64), got[i].component_id) for i in prints} == {i: (prints[i], component[i]) for i in prints}
    assert near_copies(nothing).count() == 0


def test_gray_index_finds_all_within_the_limit():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 64, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2000, 2)).astype(np.uint64)
    codes = np.unique(codes[rng.integers(0, 40, 2000)] ^ flips[:, 0] ^ flips[:, 1])
    found = set(zip(*(x.tolist() for x in GrayIndex(codes).within(codes, 3))))
    wanted = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3)
    assert found == set(zip(*(x.tolist() for x in wanted)))


def test_groups_are_searched_with_the_index(spark, monkeypatch):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 1 << 64, 50, np.uint64)[rng.integers(0, 50, 300)] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    searched, within = [], GrayIndex.within
    monkeypatch.setattr(GrayIndex, "within", lambda *a: searched.append(len(a[1])) or within(*a))
    group = np.repeat([1, 2, 3], [1, 2, 297])
    label, near = group_labels(codes, group, 3), np.bitwise_count(codes[:, None] ^ codes) <= 3
    want = np.arange(300)
    for _ in range(300):
        want = np.array([want[(group == group[i]) & near[i]].min() for i in range(300)])
    assert label.tolist() == want.tolist() and searched == [2, 297]


@pytest.mark.parametrize("limit", [40, 700])
def test_codes_within_the_limit_share_a_group(spark, monkeypatch, limit):
    monkeypatch.setattr("lineworks.llm.simhash.MOST_CODES", limit)
    rng = random.Random(limit)
    codes = [rng.getrandbits(BITS) for _ in range(500)]
    codes += [c ^ sum(1 << b for b in rng.sample(range(BITS), 3)) for c in codes]
    rows = [(c - (1 << BITS) if c >> 63 else c, i) for i, c in enumerate(codes)]
    groups = defaultdict(set)
    for r in grouped(spark.createDataFrame(rows, "fingerprint long, node long"), 3).collect():
        groups[r.key].add(r.node)
    assert max(map(len, groups.values())) <= limit
    assert all(any({i, i + 500} <= g for g in groups.values()) for i in range(500))


def test_components_of_long_paths_and_empty_graphs(spark):
    links = [(i, i + 1) for i in range(40) if i != 20] + [(100, 100), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 20 else 21 for i in range(41)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((300, 16))
    vectors = [(i, (centres[i % 300] + 0.15 * rng.standard_normal(16)).tolist()) for i in range(900)]
    vectors += [(900 + i, vectors[5][1]) for i in range(4)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (2005, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    x = np.array([v for _, v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in near_vectors(df, leaf_rows=64, part_rows=40).collect()}
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.95 * near.sum() <= found <= near.sum()
    assert all(got[i].n_links <= near[i].sum() and got[i].component_id <= i for i in range(len(x)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert near_vectors(df.limit(0)).count() == 0


def test_links_of_a_large_dense_group_are_found(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::3] = x[0] + 0.31 * x[::3]  # a third of the rows, with cosines around 0.91
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors(df, leaf_rows=16, part_rows=500).collect()}
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.99 * near.sum()
    assert {got[i].component_id for i in range(0, len(x), 3)} == {0}


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(6)
    rows = [rng.standard_normal(16).tolist() for _ in range(60)]
    long, rare = rng.standard_normal((20, 24)), rng.standard_normal(5)
    rows += [v.tolist() for v in long] + [(3 * v + 0.01).tolist() for v in long] + [rare.tolist()] * 2 + [rare.tolist()[:4]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df, leaf_rows=16).collect()}
    assert [got[i] for i in range(60, 100)] == [(1, 60 + i) for i in range(20)] * 2
    assert [got[i] for i in (100, 101, 102)] == [(1, 100), (1, 100), (0, 102)]


def test_vectors_of_equal_ids_have_links_of_their_own(spark):
    rng = np.random.default_rng(7)
    a, b = np.linalg.qr(rng.standard_normal((12, 12)))[0][:2]
    rows = [(1, a), (1, b), (2, 0.9 * a + 0.01 * b), (3, b + 0.1 * a), (4, b - 0.1 * a), (5, b), (None, a)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    got = Counter((r.vec_id, r.n_links, r.component_id) for r in near_vectors(df).collect())
    assert got == Counter([(1, 2, 1), (1, 3, 1), (2, 2, 1), (3, 3, 1), (4, 3, 1), (5, 3, 1), (None, 2, 1)])


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(5)  # invented words stand for insults
    rows = []
    for i in range(600):
        w = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 80))]
        if i % 3 == 0:
            w[rng.randrange(len(w))] = rng.choice(["blorgish", "BLORGED", "zaffle"])
        rows.append((i, " ".join(w), int(i % 3 == 0)))
    df = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    weights = learn_weights(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in df.select("doc_id", toxicity(F.col("text"), weights).alias("score")).collect()}
    right = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:]]
    assert sum(right) >= 0.95 * len(right) and scores[600] == scores[601] < 0.7
    assert not learn_weights(df, df.limit(0)).any()


def test_chat_round_trip_and_spans(spark):
    # Invented turns that imitate control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", "back\\slash \\<| \\\\", "", "é😀<", "|>"]
    assert [unescaped(escaped(t)) for t in texts] == texts
    turns = [Turn("user" if i % 2 else "assistant", t) for i, t in enumerate(texts)]
    formatted, spans, rewrites = locate_turns(render_turns, turns)
    assert read_turns(formatted) == turns and not rewrites
    assert [unescaped(formatted[a:b]) for _, _, a, b in spans] == texts
    assert [(a, b) for a, b, _, _ in spans] == list(zip([0, *[s[1] for s in spans]], [s[1] for s in spans]))
    rows = [(1, i, t.role, t.text) for i, t in enumerate(turns)] + [(None, None, None, None), (2, 0, "user", None)]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].formatted == formatted and read_turns(got[2].formatted) == [Turn("user", "")] and len(got) == 3


def test_templates_that_change_earlier_turns_are_detected():
    turns = [Turn("user", "hello"), Turn("assistant", "long thought"), Turn("user", "bye")]
    closed = lambda ts: "<s>" + "".join(f"[{t.text}]" for t in ts) + "</s>"
    text, spans, rewrites = locate_turns(closed, turns)
    assert not rewrites and [text[a:b] for _, _, a, b in spans] == ["hello", "long thought", "bye"]
    forgetful = lambda ts: "".join(f"[{t.text if t is ts[-1] else t.text[:3]}]" for t in ts)
    assert locate_turns(forgetful, turns)[1:] == ([], True)


def test_packing_is_whole_gapless_and_full(docs, nothing):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows, pieces, sequences = {r.doc_id: r.text for r in docs.collect()}, defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, vocabulary=vocabulary, length=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for i, text in rows.items():
        ids = b"".join(r.ids for r in sorted(pieces[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*token_ids(text or "", vocabulary).tolist(), 1]
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) <= 256
    assert pack_documents(nothing, vocabulary=vocabulary).count() == 0


def test_cutting_stock_meets_demand_with_little_waste():
    demand = np.random.default_rng(4).integers(0, 400, 64)
    plan = cutting_stock(demand)
    assert (sum(pattern * n for pattern, n in plan) == demand).all()
    room = (demand * np.arange(1, 65)).sum() / 64
    assert all(pattern @ np.arange(1, 65) <= 64 for pattern, _ in plan) and sum(n for _, n in plan) <= 1.02 * room + 5
    assert cutting_stock(np.zeros(8, np.int64)) == []


def test_fast_and_plain_tokenizers_agree():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in [*filter(None, made_up_texts()), "a<|endoftext|>b", "don't  stop\n\n x", " " * 1_200_000 + "x"]:
        assert token_ids(text, os.path.join(folder, "byte_bpe_50k.json")).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_source_mix_reaches_targets(spark, docs, nothing):
    rows = [(i, "w " * (i % 7 + 1), f"s{min(i % 8, 4)}" if i % 8 else None) for i in range(8000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed.collect():
        m = r["mix"]
        sizes[r.source] += m.size
        taken[r.source] += m.size * m.copies
        targets[r.source] = m.target
        assert 0 <= m.copies <= 2
    names, weights = sorted(filter(None, sizes)) + [None], (3, 1, 2, 3, 1)
    want, open_, left = {}, dict(zip(names, weights)), 1.5 * sum(sizes.values())
    while over := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * sizes[s]]:
        for s in over:
            want[s] = 2 * sizes[s]
            del open_[s]
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) < 0.1 * want[s] for s in names)
    assert repeated(mixed).count() == sum(r["mix"].copies for r in mixed.collect())
    assert mix_sources(docs.drop("mix")).count() == docs.count() and mix_sources(nothing).count() == 0


def test_few_long_documents_still_meet_the_target(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([3, 40, 900]), f"s{i % 5}") for i in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, words int, source string"), size_col="words")
    of_source = mixed.groupBy("source").agg(F.sum(F.expr("mix.size * mix.copies")).alias("taken"), F.first("mix.target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in of_source.collect())


def test_given_notices_are_found_however_they_begin(spark):
    rows = [(1, "a text\nUse  FREELY!\n"), (2, "use freely they say"), (3, "Programme use, freely.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    notices = {"Free": ("Use freely.",), "Other": ("program use freely",)}
    got = {r.doc_id: r["license"].notices for r in scan_licenses(df, notices=notices, licenses={}).collect()}
    assert got == {1: ["Free"], 2: [], 3: ["Other"]}


def test_licenses_match_in_other_dress(spark):
    mit = LICENSES["MIT"][1].replace("sublicense", "sub-license").replace('"', "“").upper()
    rows = [
        (1, "Copyright (c) 2020 Somebody Invented\n\n" + mit),
        (2, mit + " and more"),
        (3, "Some words.\nReleased under the MIT  licence\nmore"),
        (4, None),
        (5, ""),
    ]
    got = {r.doc_id: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].license_id for i in range(1, 6)] == ["MIT", None, None, None, None]
    assert [got[i].notices for i in (3, 4, 5)] == [["MIT"], [], []]


def test_long_licenses_are_known_in_their_usual_forms(spark):
    apache, gpl, mpl = (LICENSES[i][0] for i in ("Apache-2.0", "GPL-2.0", "MPL-2.0"))
    rows = [
        (1, apache),
        (2, apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody Invented")),
        (3, apache[: apache.index("END OF TERMS")]),
        (4, gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        (5, mpl.replace("http://", "https://")),
        (6, LICENSES["CC0-1.0"][0]),
        (7, LICENSES["LGPL-3.0"][0]),
        (8, gpl + " and more"),
    ]
    got = {r.doc_id: r["license"].license_id for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = ["Apache-2.0", "Apache-2.0", "Apache-2.0", "GPL-2.0", "MPL-2.0", "CC0-1.0", "LGPL-3.0", None]
    assert [got[i] for i in range(1, 9)] == want


def test_shards_are_even_and_reproducible(docs, nothing):
    for n in (1, 2, 3, 64, 65, 1000):
        assert sorted(permuted(np.arange(n), n, 9).tolist()) == list(range(n))
    place = lambda df: {r.doc_id: (r.shard, r.slot) for r in assign_shards(df, ["doc_id", "seed"], shards=7).collect()}
    first = place(docs)
    assert first == place(docs.repartition(3)) and len(set(first.values())) == docs.count()
    slots = defaultdict(list)
    for shard, slot in first.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(nothing, ["doc_id"]).count() == 0
