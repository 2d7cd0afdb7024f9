"""Technical indicators over per-instrument daily series.

Finite-window indicators (moving averages, bands, rolling deviations) are
JVM window functions over ``rowsBetween`` frames.  Recursive indicators
(exponential and Wilder smoothing) depend on every earlier row, so they run
in one grouped ``applyInPandas`` call per instrument: each group is a single
instrument's daily bars, whose length is bounded by the calendar span, and
pandas' ``ewm(adjust=False)`` evaluates the recursion in compiled code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing(n: int, key: str | Sequence[str] = "instrument_id", order: str = "trade_date"):
    """Window over a row and the ``n - 1`` rows before it, per series."""
    return (Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(order)
            .rowsBetween(-(n - 1), Window.currentRow))


def full_window_only(expr: Column, n: int, key: str | Sequence[str] = "instrument_id",
                     order: str = "trade_date") -> Column:
    """``expr`` over the trailing n rows, NULL until n rows exist."""
    w = trailing(n, key, order)
    return F.when(F.count(F.lit(1)).over(w) == n, expr.over(w))


def sma(col: str, n: int, key: str | Sequence[str] = "instrument_id", order: str = "trade_date") -> Column:
    """Simple moving average over ``n`` rows of each series."""
    return full_window_only(F.avg(col), n, key, order)


def bollinger(col: str, n: int, k: float, key: str | Sequence[str] = "instrument_id",
              order: str = "trade_date") -> tuple[Column, Column, Column]:
    """Middle, upper and lower band: the moving average, and ``k`` population
    deviations above and below it."""
    mid = full_window_only(F.avg(col), n, key, order)
    sd = full_window_only(F.stddev_pop(col), n, key, order)
    return mid, mid + k * sd, mid - k * sd


# ------------------------------------------------------- pandas kernels


def ema_values(x: np.ndarray, n: int) -> np.ndarray:
    """EMA seeded with the first value: e = a*x + (1-a)*e_prev, a = 2/(n+1)."""
    if len(x) == 0:
        return x.astype(float)
    return pd.Series(x, dtype="float64").ewm(alpha=2.0 / (n + 1), adjust=False).mean().to_numpy()


def wilder_values(x: np.ndarray, n: int, start: int) -> np.ndarray:
    """Wilder smoothing of ``x`` from index ``start``: the mean of
    ``x[start:start+n]`` at index ``start+n-1``, then s += (x - s) / n.
    Earlier positions are NaN."""
    out = np.full(len(x), np.nan)
    first = start + n - 1
    if n <= 0 or first >= len(x):
        return out
    seed = float(np.mean(x[start:first + 1]))
    tail = np.concatenate([[seed], x[first + 1:]])
    out[first:] = pd.Series(tail, dtype="float64").ewm(alpha=1.0 / n, adjust=False).mean().to_numpy()
    return out


def rsi_values(close: np.ndarray, n: int) -> np.ndarray:
    """Wilder RSI; NaN on the first n bars and where gains and losses are 0."""
    if len(close) <= n:
        return np.full(len(close), np.nan)
    d = np.diff(close, prepend=np.nan)
    gain = np.where(d > 0, d, 0.0)
    loss = np.where(d < 0, -d, 0.0)
    g = wilder_values(gain, n, 1)
    lo = wilder_values(loss, n, 1)
    total = g + lo
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(total > 0, 100.0 * g / total, np.nan)


def macd_values(close: np.ndarray, fast: int, slow: int, signal: int):
    line = ema_values(close, fast) - ema_values(close, slow)
    sig = ema_values(line, signal)
    return line, sig, line - sig


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    prev = np.concatenate([[np.nan], close[:-1]])
    hl = high - low
    with np.errstate(invalid="ignore"):
        other = np.fmax(np.abs(high - prev), np.abs(low - prev))
    return np.where(np.isnan(prev), hl, np.fmax(hl, other))


RECURSIVE_VALUES = ("ema double, rsi double, macd double, macd_signal double, "
                    "macd_hist double, tr double, atr double, in_atr boolean")


def recursive_indicators(bars: DataFrame, ema_n: int = 20, rsi_n: int = 14,
                         macd_fast: int = 12, macd_slow: int = 26, macd_signal: int = 9,
                         atr_n: int = 14, key: str = "instrument_id",
                         order: str = "trade_date", close: str = "close",
                         high: str = "high", low: str = "low") -> DataFrame:
    """EMA, RSI, MACD and ATR per series in one pass over each series.

    A series is the rows of one ``key`` ordered by ``order`` (a long key and
    a date by default).  ATR uses only the rows with both high and low;
    ``in_atr`` marks them.  The function sorts its own input, since grouped
    data arrives unordered.  Output columns keep the input key and order
    names.
    """
    if (key, order, close, high, low) != ("instrument_id", "trade_date", "close", "high", "low"):
        renamed = bars.select(F.col(key).alias("instrument_id"),
                              F.col(order).alias("trade_date"), F.col(close).alias("close"),
                              F.col(high).alias("high"), F.col(low).alias("low"))
        out = recursive_indicators(renamed, ema_n, rsi_n, macd_fast, macd_slow, macd_signal,
                                   atr_n)
        return out.withColumnsRenamed({"instrument_id": key, "trade_date": order})

    def per_instrument(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="mergesort").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype="float64")
        line, sig, hist = macd_values(close, macd_fast, macd_slow, macd_signal)
        high = pdf["high"].to_numpy(dtype="float64")
        low = pdf["low"].to_numpy(dtype="float64")
        in_atr = ~(np.isnan(high) | np.isnan(low))
        tr = np.full(len(pdf), np.nan)
        atr = np.full(len(pdf), np.nan)
        if in_atr.any():
            idx = np.flatnonzero(in_atr)
            t = true_range(high[idx], low[idx], close[idx])
            tr[idx] = t
            atr[idx] = wilder_values(t, atr_n, 0)
        return pd.DataFrame({
            "instrument_id": pdf["instrument_id"], "trade_date": pdf["trade_date"],
            "ema": ema_values(close, ema_n), "rsi": rsi_values(close, rsi_n),
            "macd": line, "macd_signal": sig, "macd_hist": hist,
            "tr": tr, "atr": atr, "in_atr": in_atr,
        })

    cols = bars.select("instrument_id", "trade_date", "close", "high", "low")
    schema = (f"instrument_id {cols.schema['instrument_id'].dataType.simpleString()}, "
              f"trade_date {cols.schema['trade_date'].dataType.simpleString()}, "
              + RECURSIVE_VALUES)
    out = cols.groupBy("instrument_id").applyInPandas(per_instrument, schema)
    # pandas NaN means "undefined" here; Spark keeps NaN as a value, so map it to NULL.
    return out.select(
        "instrument_id", "trade_date",
        *[F.when(~F.isnan(c), F.col(c)).alias(c)
          for c in ("ema", "rsi", "macd", "macd_signal", "macd_hist", "tr", "atr")],
        "in_atr")
