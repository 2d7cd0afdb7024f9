"""General time-series operators over keyed series.

``by`` lists the series keys and ``order`` the ordering column; windows are
partitioned by the series keys, so one task holds one series.  Aggregate to
bars first (``ohlcv_bars``, ``resample``) before running per-row windows on
a long series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import join_groups
from tidemark.functions.time import utc_floor
from tidemark.operators.bars import ohlcv_aggregates

_AGG = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count,
        "first": lambda c: F.min_by(c, "_ts"), "last": lambda c: F.max_by(c, "_ts")}


def resample(df: DataFrame, ts: str, every_seconds: int, aggs: Mapping[str, tuple[str, str]],
             by: Sequence[str] = ()) -> DataFrame:
    """One row per series and period of ``every_seconds`` (UTC-aligned),
    empty periods between a series' first and last included with NULL
    aggregates (0 for counts)."""
    by = list(by)
    rows = df.withColumn("period", utc_floor(ts, every_seconds)).withColumn("_ts", F.col(ts))
    got = rows.groupBy(*by, "period").agg(
        *[_AGG[fn](F.col(c)).alias(name) for name, (fn, c) in aggs.items()])
    spans = got.groupBy(*by).agg(F.min("period").alias("_a"), F.max("period").alias("_b"))
    step = F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {every_seconds})")
    grid = spans.select(*by, F.explode(F.sequence("_a", "_b", step)).alias("period"))
    out = join_groups(grid, got, by, ["period"], "left")
    counts = [name for name, (fn, _) in aggs.items() if fn == "count"]
    return out.fillna(0, subset=counts) if counts else out


def ohlcv_bars(df: DataFrame, ts: str, price: str, every_seconds: int,
               by: Sequence[str] = (), order: str | None = None,
               size: str | None = None) -> DataFrame:
    """Open, high, low, close and volume per series and UTC-aligned period.
    Ties in ``ts`` are broken by ``order``; volume is the sum of ``size``,
    or the row count without it."""
    rows = (df.withColumn("bar_start", utc_floor(ts, every_seconds))
            .withColumn("_tie", F.col(order) if order else F.lit(0))
            .withColumn("_size", F.col(size) if size else F.lit(1)))
    return rows.groupBy(*by, "bar_start").agg(*ohlcv_aggregates(
        ts=ts, tiebreak="_tie", price=price, quantity="_size", count_name="rows",
        with_vwap=size is not None))


def seasonal_decompose(df: DataFrame, col: str, period: int, by: Sequence[str],
                       order: str, phase: str | None = None) -> DataFrame:
    """Additive decomposition: centred moving-average trend over ``period``
    rows (2x(period) average for even periods), zero-mean seasonal component
    per phase, and residual.  Phase is the row position modulo ``period``
    unless a ``phase`` column is given."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(order)
    half = period // 2
    if period % 2:
        frame = w.rowsBetween(-half, half)
        trend = F.when(F.count(F.lit(1)).over(frame) == period, F.avg(col).over(frame))
    else:
        wide = w.rowsBetween(-half, half)
        edge = (F.lag(col, half).over(w) + F.lead(col, half).over(w)) / 2.0
        total = F.sum(col).over(wide) - F.lag(col, half).over(w) - F.lead(col, half).over(w)
        trend = F.when(F.count(F.lit(1)).over(wide) == period + 1, (total + edge) / period)
    ph = F.col(phase) if phase else ((F.row_number().over(w) - 1) % period)
    rows = df.withColumn("trend", trend).withColumn("_phase", ph)
    means = (rows.groupBy(*by, "_phase").agg(F.avg(F.col(col) - F.col("trend")).alias("_s"))
             .withColumn("seasonal", F.col("_s") - F.avg("_s").over(Window.partitionBy(*by))))
    return (join_groups(rows, means.select(*by, "_phase", "seasonal"), by, ["_phase"])
            .withColumn("resid", F.col(col) - F.col("trend") - F.col("seasonal"))
            .drop("_phase"))


def autocorrelation(df: DataFrame, col: str, by: Sequence[str], order: str,
                    max_lag: int) -> DataFrame:
    """sum_t (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2 per series and lag."""
    by = list(by)
    per = Window.partitionBy(*by)
    w = per.orderBy(order)
    rows = df.where(F.col(col).isNotNull()).select(
        *by, (F.col(col) - F.avg(col).over(per)).alias("_d"), F.col(order))
    rows = rows.select(*by, "_d", *[F.lag("_d", k).over(w).alias(f"_l{k}")
                                    for k in range(1, max_lag + 1)])
    sums = rows.groupBy(*by).agg(
        F.sum(F.col("_d") * F.col("_d")).alias("_den"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)])
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("_num"))
                     for k in range(1, max_lag + 1)])
    return (sums.select(*by, "_den", F.inline(lags))
            .select(*by, "lag", F.try_divide("_num", "_den").alias("acf")))


def ar1_forecast(df: DataFrame, col: str, by: Sequence[str], order: str,
                 horizon: int) -> DataFrame:
    """Least-squares AR(1) fit per series and its forecasts for steps
    1..horizon (NULL when the lagged values are constant)."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(order)
    rows = df.where(F.col(col).isNotNull()).select(*by, order, col,
                                                   F.lag(col).over(w).alias("_prev"))
    fit = rows.groupBy(*by).agg(
        F.count("_prev").alias("pairs"), F.regr_slope(col, "_prev").alias("phi"),
        F.regr_intercept(col, "_prev").alias("c"),
        F.var_pop("_prev").alias("_vx"), F.max_by(col, order).alias("_last"))
    ok = F.col("_vx") > 0
    fit = fit.withColumn("phi", F.when(ok, F.col("phi"))).withColumn("c", F.when(ok, F.col("c")))
    steps = fit.select(*by, "pairs", "phi", "c", "_last",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    fc = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.col("_last"),
                     lambda acc, _: F.col("c") + F.col("phi") * acc)
    return steps.select(*by, "step", "pairs",
                        F.when(F.col("phi").isNotNull(), fc).alias("forecast"), "phi", "c")
