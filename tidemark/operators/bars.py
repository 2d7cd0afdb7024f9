"""Open-high-low-close-volume bars from trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ohlcv_aggregates(ts: str = "exec_ts", tiebreak: str = "trade_id",
                     price: str = "price", quantity: str = "quantity",
                     count_name: str = "trade_count",
                     with_vwap: bool = True) -> list[Column]:
    """Aggregate expressions of one bar.

    open is the price at the earliest ``ts`` (ties to the smaller
    ``tiebreak``), close the price at the latest (ties to the larger).  All
    expressions are mergeable, so the bar is partially aggregated per map
    task before the shuffle on the bar key.
    """
    first = F.min(F.struct(F.col(ts), F.col(tiebreak), F.col(price).alias("p")))
    last = F.max(F.struct(F.col(ts), F.col(tiebreak), F.col(price).alias("p")))
    aggs = [
        first["p"].alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        last["p"].alias("close"),
        F.sum(quantity).alias("volume"),
        F.count(F.lit(1)).alias(count_name),
    ]
    if with_vwap:
        aggs.append(F.try_divide(F.sum(F.col(price) * F.col(quantity)),
                                 F.sum(quantity).cast("double")).alias("vwap"))
    return aggs


def ohlcv(trades: DataFrame, keys: Sequence[str], **kwargs) -> DataFrame:
    """One bar per distinct ``keys`` value."""
    return trades.groupBy(*keys).agg(*ohlcv_aggregates(**kwargs))
