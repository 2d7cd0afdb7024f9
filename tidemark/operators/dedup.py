"""Choosing one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row whose ``order`` tuple is greatest.

    Implemented as a ``max`` over a struct that leads with the ordering
    columns, which Spark aggregates partially on each map task before the
    shuffle; a key holding a large share of the rows therefore never lands
    whole in one task, unlike a ``row_number`` window.  Exact copies of the
    winning row collapse to one row.  Output columns keep the input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in rest]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, "_best._row.*").select(*df.columns)


def distinct_by(df: DataFrame, keys: Sequence[str], rows_per_task: int = 1_000_000) -> DataFrame:
    """One row per key for tables whose rows with equal keys are copies.

    Rows are dealt out by key first, into as many tasks as their number asks
    for, so the keys that a task remembers do not grow with the table or with
    the size of its files."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // rows_per_task)
    return df.repartition(tasks, *keys).dropDuplicates(list(keys))
