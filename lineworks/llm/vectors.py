"""Near copies among embedding vectors, found with a forest of random-projection trees."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.components import connected_components
from lineworks.llm.simhash import join_labels
from lineworks.llm.staging import staged


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def widest_links(vectors: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """For each vector the one farthest from it that still links; one made at the limit if none does."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -1)
    cosines[cosines < least] = 2
    away = rng.standard_normal(vectors.shape)
    away -= (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    made = least * vectors + math.sqrt(max(0.0, 1 - least * least)) * away
    return np.where(cosines.min(1, keepdims=True, initial=2) < 2, vectors[cosines.argmin(1)], made)


@dataclass
class Forest:
    """Trees that halve the vectors again and again along random directions.

    The vectors of a node are parted at their median.  Those within ``spill`` of it go to
    both sides, so that near copies are seldom parted.  A node stays whole along a direction
    in which its vectors spread little more than two that just link: a cut would part many
    links there and spare few comparisons.
    """

    directions: np.ndarray  # tree, level, dimension
    medians: np.ndarray  # tree, node; the children of node i are 2i + 1 and 2i + 2; infinite: all go left
    spill: float

    @classmethod
    def fit(cls, sample: np.ndarray, least: float, recall: float, trees: int, depth: int, spill: float, seed: int) -> Forest:
        """At least ``trees`` trees, and as many as it takes for ``recall`` of the widest links to meet.

        The links are those of vectors held out from the sample that the medians come from.
        """
        rng = np.random.default_rng(seed)
        held = min(len(sample) // 10, 1000)
        one, sample = sample[:held], sample[held:]
        other = widest_links(one, least, rng) if held else one
        met = np.zeros(held, bool)
        grown: list[Forest] = []
        while len(grown) < trees or np.count_nonzero(met) < recall * held:
            grown.append(cls.tree(sample, least, depth, spill, rng))
            (row, leaf), (row_2, leaf_2) = grown[-1].leaves(one), grown[-1].leaves(other)
            met[row[np.isin((row << (depth + 1)) + leaf, (row_2 << (depth + 1)) + leaf_2)]] = True
        return cls(np.concatenate([t.directions for t in grown]), np.concatenate([t.medians for t in grown]), spill)

    @classmethod
    def tree(cls, sample: np.ndarray, least: float, depth: int, spill: float, rng: np.random.Generator) -> Forest:
        """A forest of one tree."""
        narrow = 1.25 * math.sqrt(max(0.0, 2 - 2 * least))
        tree = cls(rng.standard_normal((1, depth, sample.shape[1])), np.full((1, (1 << depth) - 1), np.inf), spill)
        row, node = np.arange(len(sample)), np.zeros(len(sample), np.int64)
        for level in range(depth):
            place = sample[row] @ tree.directions[0, level]
            order = np.lexsort((place, node))
            nodes, first, count = np.unique(node[order], return_index=True, return_counts=True)
            mean = np.add.reduceat(place[order], first) / count
            squares = np.add.reduceat((place[order] - np.repeat(mean, count)) ** 2, first)
            wide = squares > narrow**2 * np.maximum(count - 1, 1)
            tree.medians[0, nodes[wide]] = place[order][first + count // 2][wide]
            row, node = tree.step(0, row, node, place)
        return tree

    def step(self, tree: int, row: np.ndarray, node: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Send rows on to one child of their nodes, or to both."""
        beyond = place - self.medians[tree, node]
        left, right = beyond < self.spill, beyond >= -self.spill
        return np.r_[row[left], row[right]], np.r_[2 * node[left] + 1, 2 * node[right] + 2]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, leaf) over all trees, sorted; a leaf's number is its own in the forest."""
        trees, depth, _ = self.directions.shape
        rows, leaves = [], []
        for tree in range(trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            places = vectors @ self.directions[tree].T
            for level in range(depth):
                row, node = self.step(tree, row, node, places[row, level])
            rows.append(row)
            leaves.append(node + (tree << (depth + 1)))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def first_meetings(leaves: pa.Array, leaf: int, rows: np.ndarray) -> np.ndarray:
    """For each two of the rows: whether they share no leaf with a smaller number than ``leaf``."""
    taken = leaves.take(pa.array(rows))
    owner = np.repeat(np.arange(len(rows)), taken.value_lengths().to_numpy(zero_copy_only=False))
    number = taken.flatten().to_numpy(zero_copy_only=False)
    earlier = number < leaf
    if not earlier.any():
        return np.ones((len(rows), len(rows)), bool)
    kinds, column = np.unique(number[earlier], return_inverse=True)
    member = np.zeros((len(rows), len(kinds)), np.float32)
    member[owner[earlier], column] = 1
    return member @ member.T == 0


def leaf_lists(vectors: pa.Array, forests: dict[int, Forest]) -> pa.Array:
    """The sorted leaves of each vector in the forest for its length; one leaf for a length without."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        row, leaf = np.arange(len(own)), np.zeros(len(own), np.int64)
        if length in forests:
            row, leaf = forests[length].leaves(unit_rows(vectors.take(pa.array(own))))
        rows.append(own[row])
        leaves.append(leaf + (length << 32))
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.argsort(row, kind="stable")
    starts = np.searchsorted(row[order], np.arange(len(vectors) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(leaf[order]))


def first_crowded(crowded: np.ndarray):
    """For each leaf of a vector: the vector's first crowded leaf if this one is crowded, else null."""

    @F.arrow_udf("array<long>")
    def homes(leaves: pa.Array) -> pa.Array:
        lengths = leaves.value_lengths().to_numpy(zero_copy_only=False)
        owner, leaf = np.repeat(np.arange(len(leaves)), lengths), leaves.flatten().to_numpy(zero_copy_only=False)
        full = np.isin(leaf, crowded)
        first = np.zeros(len(leaves), np.int64)
        first[owner[full][::-1]] = leaf[full][::-1]  # leaves are sorted, and the last value written stays
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(first[owner], mask=~full))

    return homes


def meetings(placed: DataFrame, part_rows: int) -> DataFrame:
    """The rows of ``placed`` once for each leaf and two parts of it (``one``, ``other``) to compare.

    A leaf above ``part_rows`` is crowded and cut into parts.  Vectors that share an earlier
    crowded leaf have met there: where they are many, they get parts of their own, which
    meet the leaf's other parts but not each other.
    """
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where(F.col("count") > part_rows)
    homes = first_crowded(np.array([r.leaf for r in sizes.select("leaf").collect()], np.int64))
    met = placed.withColumn("at", F.explode(F.arrays_zip("leaves", homes("leaves").alias("homes"))))
    met = met.select(*placed.columns, F.col("at")["leaves"].alias("leaf"), F.col("at")["homes"].alias("home"))
    rows = staged(met.where("home is not null").groupBy("leaf", "home").agg(F.count("*").alias("n")))
    apart = (F.col("home") != F.col("leaf")) & (F.col("n") >= part_rows)
    groups = rows.groupBy("leaf", F.when(apart, F.col("home")).otherwise(F.col("leaf")).alias("group"))
    groups = groups.agg(F.ceil(F.sum("n") / part_rows).alias("own"))
    leaf = Window.partitionBy("leaf")
    groups = groups.withColumn("parts", F.sum("own").over(leaf))
    groups = groups.withColumn("start", F.sum("own").over(leaf.orderBy("group")) - F.col("own"))
    known = rows.where(apart).select("leaf", "home", F.col("home").alias("group"))
    met = met.join(known, ["leaf", "home"], "left").withColumn("group", F.coalesce("group", "leaf"))
    met = met.join(groups, ["leaf", "group"], "left").fillna({"own": 1, "parts": 1, "start": 0})
    met = met.withColumn("part", F.col("start") + F.pmod(F.xxhash64("node"), F.col("own")))
    others = F.filter(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda x: (F.col("group") == F.col("leaf")) | (x < F.col("start")) | (x >= F.col("start") + F.col("own")),
    )
    met = met.withColumn("with", F.explode(others))
    return met.select("leaf", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "part", *placed.columns)


def _compare(least: float):
    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Compare the vectors of a leaf, or of two parts of one, and verify each pair.

        Per vector with a link: the smallest id linked to it here, and the number of vectors
        linked to it that it did not meet in an earlier leaf.
        """
        leaf, one, other = (k.as_py() for k in key)
        rows = rows.sort_by("node").combine_chunks()
        vectors, part = unit_rows(rows.column("vector").combine_chunks()), rows.column("part").to_numpy()
        node, size = rows.column("node").to_numpy(), rows.column("size").to_numpy()
        near = vectors @ vectors.T >= least
        np.fill_diagonal(near, False)
        if one != other:
            near &= part[:, None] != part[None, :]
        linked = np.flatnonzero(near.any(1))
        near = near[np.ix_(linked, linked)]
        new = near & first_meetings(rows.column("leaves").combine_chunks(), leaf, linked)
        label = np.arange(len(linked))
        join_labels(label, *np.nonzero(near))
        digest = rows.column("digest").to_numpy()[linked]
        return pa.table({"a": node[linked], "digest": digest, "b": node[linked][label], "links": (new @ size[linked]).astype(np.int64)})

    return compare


def vector_key(vector: Column) -> Column:
    """A 128-bit digest of a vector; null unless it has a direction: all finite, not all zero."""
    plain = F.transform(vector, lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    usable = F.forall(plain, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))) & F.exists(plain, lambda x: x != 0)
    return F.when(usable, F.struct(F.xxhash64(plain).alias("x"), F.xxhash64(F.lit(1), plain).alias("y")))


def near_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.9,
    recall: float = 0.99,
    trees: int = 10,
    leaf_rows: int = 256,
    spill: float = 0.15,
    fit_rows: int = 20_000,
    part_rows: int = 2048,
    seed: int = 11,
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with a cosine of ``least`` or more that share a leaf of a tree are linked, and
    none below.  ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable, and the vector with that id is kept.

    There are at least ``trees`` trees, and more until ``recall`` of the widest links in a
    sample meet, so that a larger table, with deeper trees, loses no more links than a small
    one.  The medians of the trees are fitted on at most ``fit_rows`` vectors (the smallest hashes
    of their digests); all vectors are then sent down every tree.  ``fit_rows`` bounds the
    number of leaves, so raise it with the table: about 4 for each ``leaf_rows`` vectors.
    Equal vectors are collapsed to one that carries their number.  A leaf above ``part_rows``
    is cut into parts, and each two parts meet in a task of their own (:func:`meetings`).  Pairs are counted
    where they are found and never written out.

    Vectors link with others of their length only, and each length with more than
    ``leaf_rows`` vectors has a forest of its own.  Null and zero vectors and those with a
    null or non-finite component link with nothing.  Rows with equal ids are vectors of their own,
    with their own links, that share the id's component.  An empty table gives an empty result.
    """
    keyed = staged(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), vector_key(F.col(vector_col)).alias("key")))
    classes = staged(
        keyed.where("key is not null").groupBy("key").agg(F.min("id").alias("node"), F.count("*").alias("size"), F.first("vector").alias("vector"))
    )
    distinct = classes.where("node is not null").select("node", "size", "vector", "key")
    forests = {}
    for length, total in distinct.groupBy(F.size("vector")).count().where(F.col("count") > leaf_rows).collect():
        sample = distinct.where(F.size("vector") == length).orderBy("key").limit(fit_rows).select("vector").toArrow()
        points = unit_rows(sample.column(0).combine_chunks())
        depth = min(math.ceil(math.log2(total / leaf_rows)), int(math.log2(len(points) / 4 + 1)))
        forests[length] = Forest.fit(points, least, recall, trees if depth else 1, depth, spill, seed)

    @F.arrow_udf("array<long>")
    def leaves(batch: pa.Array) -> pa.Array:
        return leaf_lists(batch, forests)

    digest = F.col("key.x").alias("digest")  # tells vectors of equal ids apart
    placed = staged(distinct.select("node", "size", "vector", digest, leaves("vector").alias("leaves")))
    links = meetings(placed, part_rows).groupBy("leaf", "one", "other")
    links = staged(links.applyInArrow(_compare(least), "a long, digest long, b long, links long"))

    counts = links.groupBy(F.col("a").alias("node"), "digest").agg(F.sum("links").alias("links"))
    found = classes.withColumn("digest", digest).join(counts, ["node", "digest"], "left").join(connected_components(links.select("a", "b")), "node", "left")
    found = found.select("key", "size", "links", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return keyed.join(found, "key", "left").select(
        F.col("id").alias(id_col),
        (F.coalesce(F.col("size") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
