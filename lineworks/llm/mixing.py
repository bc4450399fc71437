"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.staging import staged
from lineworks.llm.words import WORD

#: Source tables of up to so many rows are sent whole to every executor.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source: its size and the size that it gets in the mix.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, take
    the weights in turn and share ``share`` times all sizes.  A source stops at ``most``
    times its own size; what it leaves is shared by weight among the others until none
    is above.  So target = min(most * size, level * weight) with one level for all,
    which running sums over the sources ordered by size per weight give directly.
    If ``share`` is ``most`` or more, every source is at its limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighed = per_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
    limit = F.col("source_size") * F.lit(float(most))
    everywhere = Window.partitionBy()
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # The level is that of the first source, in this order, which isn't held back by its limit;
    # the sources after it would give lower ones.
    free = F.when(level * F.col("weight") < limit, level)
    return (
        weighed.withColumn("free", free)
        .withColumn("level", F.max("free").over(everywhere))
        .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
        .select("source", "source_size", "target")
    )


def copies(rate: Column, of: Column, series: Column) -> Column:
    """floor(rate), plus one more if the hash of ``of`` in this series falls below the fraction."""
    draw = F.pmod(F.xxhash64(series, of), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def with_series(targets: DataFrame, sizes: DataFrame, seed: int, tries: int) -> DataFrame:
    """``targets`` with each source's ``rate`` and the ``series`` of draws that takes it nearest its target."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = of_few_sources(staged(targets.withColumn("rate", rate)))
    known = targets.select(F.col("source").alias("__source"), "target", "rate")
    joined = sizes.join(known, F.col("source").eqNullSafe(F.col("__source")))
    misses = [F.struct(F.abs(F.sum(F.col("size") * copies(F.col("rate"), F.col("id"), F.lit(seed + i))) - F.first("target")), F.lit(seed + i).alias("series")) for i in range(tries)]
    nearest = joined.groupBy("__source").agg(F.least(*misses)["series"].alias("series"))
    return targets.join(nearest, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def of_few_sources(rows: DataFrame) -> DataFrame:
    """``rows`` (written ones, one for each source), sent whole to every executor if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_SOURCES else rows


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size_col: str | None = None,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    tries: int = 64,
    result_col: str = "mix",
) -> DataFrame:
    """``docs`` with a struct ``result_col``: size, source_size, target and copies.

    A source's repetition rate is its target over its size.  Each document is taken
    floor(rate) times, plus once more if the hash of its id falls below the rate's fraction,
    so runs agree and no document needs to know of another.  Where a few long documents
    decide a source, one series of draws can miss its target by far; so ``tries`` series are
    summed up, and each source gets the one that comes nearest.  Only sums for each source
    are shuffled; the texts stay where they are, unless there are more than
    ``BROADCAST_SOURCES`` sources, when an adaptive join deals them out.

    Sizes are word counts, or the values of ``size_col`` if it is given.  Null and blank texts
    have size 0 and follow their source's rate.  A source without words has rate 0.  The null
    source is a source.  Rows with equal ids share one draw.  An empty table gives an empty
    result.  Other columns pass through unchanged, but one named ``result_col`` is replaced.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long") if size_col else word_count(F.col(text_col))
    sizes = staged(docs.select(F.col(source_col).alias("source"), size.alias("size"), F.col(id_col).alias("id")))
    targets = with_series(source_targets(sizes, weights, share, most), sizes, seed, tries)
    targets = of_few_sources(staged(targets.select(F.struct("source", "source_size", "target", "rate", "series").alias("__of_source"))))
    source = F.col("__of_source")
    mixed = F.struct(
        size.alias("size"),
        source["source_size"].alias("source_size"),
        source["target"].alias("target"),
        copies(source["rate"], F.col(id_col), source["series"]).alias("copies"),
    )
    joined = docs.join(targets, F.col(source_col).eqNullSafe(source["source"]), "left")
    return joined.withColumn(result_col, mixed).drop("__of_source")


def repeated(mixed: DataFrame, result_col: str = "mix") -> DataFrame:
    """The mix itself: every document of :func:`mix_sources` as many times as it is taken."""
    columns = [c for c in mixed.columns if c != result_col]
    copies = F.col(result_col)["copies"].cast("int")
    once_each = F.when(copies > 0, F.array_repeat(F.lit(True), copies))
    return mixed.select(*columns, F.explode(once_each).alias("__copy")).drop("__copy")
