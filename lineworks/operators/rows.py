"""User logic on rows: one-to-many, one-to-one, and named chains of steps.

Prefer column expressions; these helpers are for logic that only Python can state.
Both run user functions in Arrow batches on the executors, partition by partition,
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

RowFunction = Callable[[dict[str, Any]], Iterable[Mapping[str, Any] | Sequence[Any]]]
Step = Callable[[DataFrame], DataFrame]

#: Output rows that a task holds at once, however many a function yields.
OUTPUT_ROWS = 10_000


def flat_map_rows(df: DataFrame, fn: RowFunction, schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); it yields any number of output rows.

    Output rows are dicts or tuples matching ``schema``.  Rows are handed over in
    Arrow batches (``mapInArrow``), so only the user function itself runs per row, and
    output leaves in chunks of ``OUTPUT_ROWS``.
    """
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (out for batch in batches for row in batch.to_pylist() for out in fn(row))
        while rows := list(islice(made, OUTPUT_ROWS)):
            named = [dict(out) if isinstance(out, Mapping) else dict(zip(names, out)) for out in rows]
            yield pa.RecordBatch.from_pylist(named, schema=_arrow_schema(out_schema))

    return df.mapInArrow(run, out_schema)


def map_rows(df: DataFrame, fn: Callable[..., Any], return_type: DataType | str, *columns: str, name: str = "value") -> DataFrame:
    """Add column ``name``: ``fn`` applied to ``columns`` of each row, one value per row.

    Runs as an Arrow-optimised Python UDF; the other columns stay in the JVM.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))


def compose(*steps: Step, name: str | None = None) -> Step:
    """Package ``steps`` as one reusable step, applied with ``df.transform(step)``."""

    def composed(df: DataFrame) -> DataFrame:
        return reduce(lambda acc, step: acc.transform(step), steps, df)

    composed.__name__ = name or "_then_".join(getattr(s, "__name__", "step") for s in steps)
    composed.__doc__ = "Chain of steps: " + ", ".join(getattr(s, "__name__", "step") for s in steps)
    return composed


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
