"""Toxicity scores by logistic regression with FTRL-proximal updates over hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.llm.words import IS_SPACE, chunks, mixed, words_of

#: White space, other ASCII control characters and ASCII punctuation part words here.
GAPS = IS_SPACE.copy()
GAPS[[b for b in range(128) if not chr(b).isalnum()]] = True
STEM_BYTES = (4, 5, 6)
BIAS = 0


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature), with repeats: words, their stems, word pairs and skip-grams.

    A stem is the first few bytes of a word; a skip-gram is a word and the next but one.
    """
    words = words_of(texts, GAPS)
    of = np.repeat(np.arange(len(texts)), words.counts())
    single = words.hashes()
    owners, codes = [of], [mixed(single ^ np.uint64(1))]
    for size in STEM_BYTES:
        owners.append(of)
        codes.append(mixed(words.hashes(size) + np.uint64(size)))
    for gap in (1, 2):
        together = of[gap:] == of[:-gap]
        owners.append(of[gap:][together])
        codes.append(mixed(single[:-gap] * np.uint64(2 * gap + 1) ^ single[gap:])[together])
    return np.concatenate(owners), 1 + (np.concatenate(codes) >> np.uint64(64 - bits)).astype(np.int64)


class Ftrl:
    """Online logistic regression: each coordinate has its own rate, and L1 keeps most at zero."""

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        weight = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weight.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * weight
        self.n[at] = n + slope * slope


def _fit(bits: int, epochs: int, **rates: float):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for part in chunks(batch, "text"):
                of, feature = features(part.column("text"), bits)
                keys = np.unique(of << (bits + 1) | feature)
                edges = np.searchsorted(keys >> (bits + 1), np.arange(1, len(part)))
                rows += [np.r_[BIAS, x & ((2 << bits) - 1)].astype(np.int32) for x in np.split(keys, edges)]
                labels += part.column("label").to_pylist()
        model = Ftrl((1 << bits) + 1, **rates)
        rng = np.random.default_rng(3)
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                model.learn(rows[i], labels[i])
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])

    return fit


def learn_weights(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    bits: int = 20,
    most_rows: int = 20_000,
    epochs: int = 3,
    alpha: float = 3.0,
    beta: float = 1.0,
    l1: float = 5.0,
    l2: float = 0.0,
) -> np.ndarray:
    """Weights of 2**bits hashed features, learned from the labelled documents.

    At most ``most_rows`` labels (0 or 1) are used, those with the smallest hashes of their
    ids; they are chosen before any text is read.  They are learned in one task, since every
    update builds on the one before.  Null labels and ids are ignored, and a null text has no
    words.  Without examples all weights are zero.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null")
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_rows)
    chosen = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).join(F.broadcast(known), "id").select("text", "label")
    fit = _fit(bits, epochs, alpha=alpha, beta=beta, l1=l1, l2=l2)
    learned = chosen.repartition(1).mapInArrow(fit, "feature long, weight double").toArrow()
    weights = np.zeros((1 << bits) + 1, np.float32)
    weights[learned.column("feature").to_numpy()] = learned.column("weight").to_numpy()
    return weights


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """The score of each whole text, 0 to 1; a null or empty one gets that of no words."""
    bits = (len(weights) - 1).bit_length() - 1
    used = np.flatnonzero(weights)
    values = weights[used]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros((1 << bits) + 1, np.float32)
        table[used] = values
        out = []
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            of, feature = features(part.column(0), bits)
            telling = table[feature] != 0
            keys = np.unique(of[telling] << (bits + 1) | feature[telling])
            sums = np.bincount(keys >> (bits + 1), table[keys & ((2 << bits) - 1)], len(part)) + table[BIAS]
            out.append(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
        return pa.array(np.concatenate(out) if out else np.empty(0))

    return score(F.lower(text))
