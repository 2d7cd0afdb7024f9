"""Daily indicator and series jobs, and the feature table behind the model
and the dashboard charts.

Every series is one instrument's clean bars in trade-date order with missing
days skipped.  Windows are partitioned by instrument, so the largest unit of
work is one instrument's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_code
from tidemark.operators.indicators import (
    bollinger,
    full_window_only,
    recursive_indicators,
    sma,
)
from tidemark.plans.prices import PRICE_CTES, PriceData, adjusted_closes, simple_returns
from tidemark.session import stage

FEATURE_COLUMNS = ["instrument_id", "symbol", "exchange", "sector", "trade_date", "close",
                   "ret_1d", "sma_20", "ema_20", "rsi_14", "macd", "macd_signal",
                   "macd_hist", "bb_upper", "bb_lower", "atr_14"]


def sma_series(bars: DataFrame, n: int = 20) -> DataFrame:
    return bars.select("instrument_id", "trade_date", "close", sma("close", n).alias("sma"))


def bollinger_series(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    mid, up, lo = bollinger("close", n, k)
    return bars.select("instrument_id", "trade_date", mid.alias("middle"),
                       up.alias("upper"), lo.alias("lower"))


def ema_series(bars: DataFrame, n: int = 20) -> DataFrame:
    rec = recursive_indicators(bars, ema_n=n)
    return (bars.select("instrument_id", "trade_date", "close")
            .join(rec.select("instrument_id", "trade_date", "ema"),
                  ["instrument_id", "trade_date"]))


def rsi_series(bars: DataFrame, n: int = 14) -> DataFrame:
    rec = recursive_indicators(bars, rsi_n=n)
    return (bars.select("instrument_id", "trade_date", "close")
            .join(rec.select("instrument_id", "trade_date", "rsi"),
                  ["instrument_id", "trade_date"]))


def macd_series(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    rec = recursive_indicators(bars, macd_fast=fast, macd_slow=slow, macd_signal=signal)
    return rec.select("instrument_id", "trade_date", "macd",
                      F.col("macd_signal").alias("signal"), F.col("macd_hist").alias("hist"))


def atr_series(bars: DataFrame, n: int = 14) -> DataFrame:
    rec = recursive_indicators(bars, atr_n=n)
    return rec.where(F.col("in_atr")).select("instrument_id", "trade_date", "tr", "atr")


def daily_features(bars: DataFrame, returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """The feature table: one row per clean bar with its indicators."""
    mid, up, lo = bollinger("close", 20, 2.0)
    windowed = bars.select("instrument_id", "trade_date", "close",
                           sma("close", 20).alias("sma_20"),
                           up.alias("bb_upper"), lo.alias("bb_lower"))
    rec = recursive_indicators(bars).select(
        "instrument_id", "trade_date", F.col("ema").alias("ema_20"),
        F.col("rsi").alias("rsi_14"), "macd", "macd_signal", "macd_hist",
        F.col("atr").alias("atr_14"))
    ret = returns.select("instrument_id", "trade_date", F.col("ret").alias("ret_1d"))
    inst = instruments.select("instrument_id", "symbol", "exchange", "sector")
    return (windowed.join(rec, ["instrument_id", "trade_date"])
            .join(ret, ["instrument_id", "trade_date"], "left")
            .join(inst, "instrument_id")
            .select(*FEATURE_COLUMNS))


def realised_volatility(valid_returns: DataFrame, n: int = 21,
                        periods_per_year: int = 252) -> DataFrame:
    vol = full_window_only(F.stddev_samp("ret"), n)
    return (valid_returns.select("instrument_id", "trade_date", vol.alias("vol_21"))
            .withColumn("ann_vol", F.col("vol_21") * F.sqrt(F.lit(float(periods_per_year)))))


def drawdowns(adjusted: DataFrame) -> DataFrame:
    """Largest fall from a running peak per instrument, with its dates."""
    running = (Window.partitionBy("instrument_id").orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = adjusted.select(
        "instrument_id", "trade_date", "adjusted_close",
        F.max("adjusted_close").over(running).alias("peak"))
    rows = rows.withColumn("dd", F.try_divide(F.col("adjusted_close"), F.col("peak")) - 1.0)
    worst = rows.groupBy("instrument_id").agg(
        F.min(F.struct("dd", "trade_date", "peak")).alias("w"))
    worst = worst.select("instrument_id", F.col("w.dd").alias("max_drawdown"),
                         F.col("w.trade_date").alias("trough_date"),
                         F.col("w.peak").alias("trough_peak"))
    peaks = (rows.join(worst, "instrument_id")
             .where((F.col("trade_date") <= F.col("trough_date"))
                    & (F.col("adjusted_close") == F.col("trough_peak")))
             .groupBy("instrument_id").agg(F.min("trade_date").alias("peak_date")))
    return (worst.join(peaks, "instrument_id")
            .select("instrument_id", "max_drawdown", "peak_date", "trough_date"))


def volume_average(bars: DataFrame, n: int = 20) -> DataFrame:
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    avg = F.when(F.row_number().over(w) >= n,
                 F.avg("volume").over(w.rowsBetween(-(n - 1), Window.currentRow)))
    return (bars.select("instrument_id", "trade_date", "volume", avg.alias("avg_volume_20"))
            .withColumn("rel_volume", F.try_divide(F.col("volume").cast("double"),
                                                   F.col("avg_volume_20"))))


def weekday_decomposition(bars: DataFrame, half_width: int = 2) -> DataFrame:
    """Additive decomposition of daily volume: centred moving-average trend,
    zero-mean weekday season, residual."""
    series = bars.where(F.col("volume").isNotNull()).select(
        "instrument_id", "trade_date", "volume")
    w = (Window.partitionBy("instrument_id").orderBy("trade_date")
         .rowsBetween(-half_width, half_width))
    size = 2 * half_width + 1
    trend = F.when(F.count(F.lit(1)).over(w) == size, F.avg("volume").over(w))
    rows = (series.withColumn("trend", trend)
            .withColumn("phase", F.weekday("trade_date"))
            .withColumn("detrended", F.col("volume") - F.col("trend")))
    phases = rows.groupBy("instrument_id", "phase").agg(F.avg("detrended").alias("s_p"))
    phases = phases.withColumn(
        "seasonal", F.col("s_p") - F.avg("s_p").over(Window.partitionBy("instrument_id")))
    return (rows.join(phases.select("instrument_id", "phase", "seasonal"),
                      ["instrument_id", "phase"])
            .select("instrument_id", "trade_date", "volume", "trend", "seasonal",
                    (F.col("volume") - F.col("trend") - F.col("seasonal")).alias("resid")))


def ar1_forecasts(valid_returns: DataFrame, horizon: int = 5, min_pairs: int = 10) -> DataFrame:
    """Least-squares AR(1) per instrument and its h-step forecasts."""
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    pairs = valid_returns.select("instrument_id", "trade_date", "ret",
                                 F.lag("ret").over(w).alias("prev"))
    fit = pairs.groupBy("instrument_id").agg(
        F.count("prev").alias("pairs"),
        F.regr_slope("ret", "prev").alias("phi"),
        F.regr_intercept("ret", "prev").alias("c"),
        F.var_pop(F.when(F.col("prev").isNotNull(), F.col("prev"))).alias("var_prev"),
        F.max_by("ret", "trade_date").alias("last"))
    fit = (fit.where(F.col("pairs") >= min_pairs)
           .withColumn("phi", F.when(F.col("var_prev") > 0, F.col("phi")))
           .withColumn("c", F.when(F.col("var_prev") > 0, F.col("c"))))
    steps = fit.select("instrument_id", "phi", "c", "last",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    forecast = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.col("last"),
                           lambda acc, _: F.col("c") + F.col("phi") * acc)
    return steps.select("instrument_id", F.col("step").cast("int"),
                        F.when(F.col("phi").isNotNull(), forecast).alias("forecast"),
                        "phi", "c")


def autocorrelations(valid_returns: DataFrame, max_lag: int = 10) -> DataFrame:
    """Sample autocorrelation per instrument for lags 1..max_lag."""
    per = Window.partitionBy("instrument_id")
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    rows = valid_returns.select(
        "instrument_id", "trade_date",
        (F.col("ret") - F.avg("ret").over(per)).alias("d"),
        F.count(F.lit(1)).over(per).alias("n"))
    rows = rows.select("instrument_id", "n", "d",
                       *[F.lag("d", k).over(w).alias(f"l{k}") for k in range(1, max_lag + 1)])
    sums = rows.where(F.col("n") > max_lag).groupBy("instrument_id").agg(
        F.sum(F.col("d") * F.col("d")).alias("den"),
        *[F.sum(F.col("d") * F.col(f"l{k}")).alias(f"s{k}") for k in range(1, max_lag + 1)])
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("num"))
                     for k in range(1, max_lag + 1)])
    return (sums.select("instrument_id", "den", F.inline(lags))
            .select("instrument_id", "lag", F.try_divide("num", "den").alias("acf")))


def chart_rows(features: DataFrame, symbols: Sequence[str], date_from=None,
               date_to=None) -> DataFrame:
    """Feature rows for the symbols and dates picked in the chart selectors."""
    rows = features
    if symbols:
        wanted = sorted({s.strip().upper() for s in symbols})
        rows = rows.where(clean_code("symbol").isin(wanted))
    if date_from is not None:
        rows = rows.where(F.col("trade_date") >= F.lit(date_from))
    if date_to is not None:
        rows = rows.where(F.col("trade_date") <= F.lit(date_to))
    return rows.select("symbol", "trade_date", "close", "sma_20", "bb_upper",
                       "bb_lower", "rsi_14")


class FeatureData:
    def __init__(self, spark: SparkSession, root: str, deliveries: DataFrame | None = None):
        self.prices = PriceData(spark, root, deliveries)
        self._features = None

    def bars(self) -> DataFrame:
        """The clean bars, staged once: windows, the recursive indicators and
        the returns each read them."""
        return self.prices.staged("bars")

    def features(self, bars: DataFrame | None = None) -> DataFrame:
        """The feature table, for all clean bars or for the given ones, which
        hold whole histories of their instruments."""
        p = self.prices
        if bars is not None:
            bars = stage(bars)
            return daily_features(bars, simple_returns(adjusted_closes(bars, p.actions())), p.instruments)
        if self._features is None:
            self._features = daily_features(self.bars(), p.returns(), p.instruments)
        return self._features


# ---------------------------------------------------------------- jobs


def sma_close(spark: SparkSession, root: str) -> DataFrame:
    """20-bar simple moving average of the close per instrument."""
    return sma_series(PriceData(spark, root).bars())


def ema_close(spark: SparkSession, root: str) -> DataFrame:
    """20-bar exponential moving average of the close per instrument."""
    return ema_series(PriceData(spark, root).bars())


def rsi_close(spark: SparkSession, root: str) -> DataFrame:
    """14-bar Wilder relative strength index of the close per instrument."""
    return rsi_series(PriceData(spark, root).bars())


def macd_close(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram of the close per instrument."""
    return macd_series(PriceData(spark, root).bars())


def bollinger_close(spark: SparkSession, root: str) -> DataFrame:
    """20-bar Bollinger bands (2 deviations) of the close per instrument."""
    return bollinger_series(PriceData(spark, root).bars())


def atr_bars(spark: SparkSession, root: str) -> DataFrame:
    """14-bar Wilder average true range per instrument."""
    return atr_series(PriceData(spark, root).bars())


def indicator_features(spark: SparkSession, root: str) -> DataFrame:
    """The daily feature table behind the direction model and the charts."""
    return FeatureData(spark, root).features()


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 21-return volatility per instrument, also annualised."""
    return realised_volatility(PriceData(spark, root).valid_returns())


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest peak-to-trough fall of the adjusted close per instrument."""
    return drawdowns(PriceData(spark, root).adjusted())


def rolling_volume_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 20-bar average volume and today's volume relative to it."""
    return volume_average(PriceData(spark, root).bars())


def volume_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Weekday decomposition of daily volume into trend, season and residual."""
    return weekday_decomposition(PriceData(spark, root).bars())


def ar_forecast_returns(spark: SparkSession, root: str) -> DataFrame:
    """AR(1) fit of daily returns per instrument and five-step forecasts."""
    return ar1_forecasts(PriceData(spark, root).valid_returns())


def return_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of daily returns per instrument for lags 1 to 10."""
    return autocorrelations(PriceData(spark, root).valid_returns())


# Selection shown by default on the dashboard price chart.
CHART_SYMBOLS = ["qxa", " ZEPH"]
CHART_FROM = "2023-01-01"
CHART_TO = "2023-12-31"


def dashboard_price_chart(spark: SparkSession, root: str, symbols=CHART_SYMBOLS,
                          date_from=CHART_FROM, date_to=CHART_TO) -> DataFrame:
    """Chart rows for a selection.  Indicators need each selected series'
    whole history, so the selection restricts instruments before the
    indicators are computed and restricts dates only afterwards."""
    d = FeatureData(spark, root)
    bars = d.prices.bars()
    if symbols:
        wanted = sorted({s.strip().upper() for s in symbols})
        bars = bars.where(F.col("symbol").isin(wanted))
    return chart_rows(d.features(bars), symbols, F.lit(date_from).cast("date")
                      if date_from else None,
                      F.lit(date_to).cast("date") if date_to else None)


# --------------------------------------------------- DuckDB statements

SMA_SQL = f"""WITH {PRICE_CTES}
SELECT instrument_id, trade_date, close,
  CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS sma
FROM bars WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date
                       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_SQL = f"""WITH {PRICE_CTES}
SELECT instrument_id, trade_date,
  CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS middle,
  CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_pop(close) OVER w END
    AS upper,
  CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_pop(close) OVER w END
    AS lower
FROM bars WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date
                       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# The recursive indicators as recursive CTEs over each numbered series.
EMA_SQL = f"""WITH RECURSIVE {PRICE_CTES},
s AS (SELECT instrument_id, trade_date, close,
             row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS i FROM bars),
e(instrument_id, i, trade_date, close, ema) AS (
  SELECT instrument_id, i, trade_date, close, close FROM s WHERE i = 1
  UNION ALL
  SELECT s.instrument_id, s.i, s.trade_date, s.close, 2.0 / 21 * s.close + (1 - 2.0 / 21) * e.ema
  FROM e JOIN s ON s.instrument_id = e.instrument_id AND s.i = e.i + 1)
SELECT instrument_id, trade_date, close, ema FROM e
"""

RSI_SQL = f"""WITH RECURSIVE {PRICE_CTES},
s AS (SELECT instrument_id, trade_date, close,
             row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS i,
             greatest(close - lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date), 0)
               AS gain,
             greatest(lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - close, 0)
               AS loss
      FROM bars),
seed AS (SELECT instrument_id, avg(gain) AS g, avg(loss) AS l FROM s WHERE i BETWEEN 2 AND 15
         GROUP BY 1 HAVING count(*) = 14),
r(instrument_id, i, g, l) AS (
  SELECT instrument_id, 15, g, l FROM seed
  UNION ALL
  SELECT s.instrument_id, s.i, r.g + (s.gain - r.g) / 14, r.l + (s.loss - r.l) / 14
  FROM r JOIN s ON s.instrument_id = r.instrument_id AND s.i = r.i + 1)
SELECT s.instrument_id, s.trade_date, s.close,
       CASE WHEN r.g + r.l > 0 THEN 100 * r.g / (r.g + r.l) END AS rsi
FROM s LEFT JOIN r USING (instrument_id, i)
"""

MACD_SQL = f"""WITH RECURSIVE {PRICE_CTES},
s AS (SELECT instrument_id, trade_date, close,
             row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS i FROM bars),
e(instrument_id, i, trade_date, f, sl, sg) AS (
  SELECT instrument_id, i, trade_date, close, close, CAST(0 AS DOUBLE) FROM s WHERE i = 1
  UNION ALL
  SELECT s.instrument_id, s.i, s.trade_date,
         2.0 / 13 * s.close + (1 - 2.0 / 13) * e.f,
         2.0 / 27 * s.close + (1 - 2.0 / 27) * e.sl,
         2.0 / 10 * ((2.0 / 13 * s.close + (1 - 2.0 / 13) * e.f)
                     - (2.0 / 27 * s.close + (1 - 2.0 / 27) * e.sl)) + (1 - 2.0 / 10) * e.sg
  FROM e JOIN s ON s.instrument_id = e.instrument_id AND s.i = e.i + 1)
SELECT instrument_id, trade_date, f - sl AS macd, sg AS signal, f - sl - sg AS hist FROM e
"""

ATR_SQL = f"""WITH RECURSIVE {PRICE_CTES},
s AS (SELECT instrument_id, trade_date,
             row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS i,
             CASE WHEN lag(close) OVER w IS NULL THEN high - low
                  ELSE greatest(high - low, abs(high - lag(close) OVER w),
                                abs(low - lag(close) OVER w)) END AS tr
      FROM bars WHERE high IS NOT NULL AND low IS NOT NULL
      WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)),
seed AS (SELECT instrument_id, avg(tr) AS a FROM s WHERE i <= 14 GROUP BY 1
         HAVING count(*) = 14),
r(instrument_id, i, a) AS (
  SELECT instrument_id, 14, a FROM seed
  UNION ALL
  SELECT s.instrument_id, s.i, r.a + (s.tr - r.a) / 14
  FROM r JOIN s ON s.instrument_id = r.instrument_id AND s.i = r.i + 1)
SELECT s.instrument_id, s.trade_date, s.tr, r.a AS atr
FROM s LEFT JOIN r USING (instrument_id, i)
"""

VOLATILITY_SQL = f"""WITH {PRICE_CTES}
SELECT instrument_id, trade_date,
  CASE WHEN count(*) OVER w = 21 THEN stddev_samp(ret) OVER w END AS vol_21,
  CASE WHEN count(*) OVER w = 21 THEN stddev_samp(ret) OVER w END * sqrt(252) AS ann_vol
FROM returns WHERE ret IS NOT NULL
WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date
             ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

DRAWDOWN_SQL = f"""WITH {PRICE_CTES},
r AS (SELECT instrument_id, trade_date, adjusted_close,
             max(adjusted_close) OVER (PARTITION BY instrument_id ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM adjusted),
d AS (SELECT *, adjusted_close / peak - 1 AS dd FROM r),
w AS (SELECT instrument_id, min(dd) AS max_drawdown FROM d GROUP BY 1),
t AS (SELECT d.instrument_id, w.max_drawdown, min(d.trade_date) AS trough_date
      FROM d JOIN w ON w.instrument_id = d.instrument_id AND d.dd = w.max_drawdown
      GROUP BY 1, 2),
tp AS (SELECT t.*, d.peak AS trough_peak FROM t JOIN d
       ON d.instrument_id = t.instrument_id AND d.trade_date = t.trough_date)
SELECT tp.instrument_id, tp.max_drawdown, min(d.trade_date) AS peak_date, tp.trough_date
FROM tp JOIN d ON d.instrument_id = tp.instrument_id AND d.trade_date <= tp.trough_date
  AND d.adjusted_close = tp.trough_peak
GROUP BY tp.instrument_id, tp.max_drawdown, tp.trough_date
"""

VOLUME_AVERAGE_SQL = f"""WITH {PRICE_CTES},
a AS (SELECT instrument_id, trade_date, volume,
        CASE WHEN row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) >= 20
             THEN avg(volume) OVER (PARTITION BY instrument_id ORDER BY trade_date
                                    ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END
          AS avg_volume_20
      FROM bars)
SELECT *, volume / nullif(avg_volume_20, 0) AS rel_volume FROM a
"""

SEASONALITY_SQL = f"""WITH {PRICE_CTES},
s AS (SELECT instrument_id, trade_date, volume,
        CASE WHEN count(*) OVER w = 5 THEN avg(volume) OVER w END AS trend,
        isodow(trade_date) - 1 AS phase
      FROM bars WHERE volume IS NOT NULL
      WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date
                   ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
p AS (SELECT instrument_id, phase, avg(volume - trend) AS s_p FROM s GROUP BY 1, 2),
q AS (SELECT *, s_p - avg(s_p) OVER (PARTITION BY instrument_id) AS seasonal FROM p)
SELECT s.instrument_id, s.trade_date, s.volume, s.trend, q.seasonal,
       s.volume - s.trend - q.seasonal AS resid
FROM s JOIN q USING (instrument_id, phase)
"""

AR_FORECAST_SQL = f"""WITH RECURSIVE {PRICE_CTES},
x AS (SELECT instrument_id, trade_date, ret,
             lag(ret) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev
      FROM returns WHERE ret IS NOT NULL),
fit AS (SELECT instrument_id, count(prev) AS pairs,
               CASE WHEN var_pop(CASE WHEN prev IS NOT NULL THEN prev END) > 0
                    THEN regr_slope(ret, prev) END AS phi,
               CASE WHEN var_pop(CASE WHEN prev IS NOT NULL THEN prev END) > 0
                    THEN regr_intercept(ret, prev) END AS c,
               arg_max(ret, trade_date) AS last
        FROM x GROUP BY 1 HAVING count(prev) >= 10),
f(instrument_id, step, forecast, phi, c) AS (
  SELECT instrument_id, 1, c + phi * last, phi, c FROM fit
  UNION ALL
  SELECT instrument_id, step + 1, c + phi * forecast, phi, c FROM f WHERE step < 5)
SELECT instrument_id, CAST(step AS INTEGER) AS step, forecast, phi, c FROM f
"""

AUTOCORRELATION_SQL = f"""WITH {PRICE_CTES},
x AS (SELECT instrument_id, trade_date, ret - avg(ret) OVER (PARTITION BY instrument_id) AS d,
             count(*) OVER (PARTITION BY instrument_id) AS n,
             row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS t
      FROM returns WHERE ret IS NOT NULL),
den AS (SELECT instrument_id, sum(d * d) AS den FROM x WHERE n > 10 GROUP BY 1),
lags AS (SELECT unnest(range(1, 11)) AS lag)
SELECT den.instrument_id, CAST(lags.lag AS INTEGER) AS lag,
       (SELECT sum(a.d * b.d) FROM x a JOIN x b ON a.instrument_id = b.instrument_id
          AND b.t = a.t - lags.lag WHERE a.instrument_id = den.instrument_id)
         / nullif(den.den, 0) AS acf
FROM den, lags
"""
