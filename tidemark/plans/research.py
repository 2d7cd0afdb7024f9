"""Research on prices and forecasts: price versions as they were known, what
forecasts would have earned, sector indexes, and how features are distributed
and relate to returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_code
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.indicators import bollinger, recursive_indicators, sma
from tidemark.operators.statistics import box_statistics, equal_width_histogram, ols_regression
from tidemark.plans.features import FeatureData
from tidemark.plans.models import RAW_FEATURES, Z_FEATURES, ModelData, raw_feature_rows
from tidemark.plans.predictions import MODEL_KEYS, PREDICTION_CTES, PredictionData
from tidemark.plans.prices import PRICE_CTES, PriceData, direction, open_days, reject_reason
from tidemark.session import stage
from tidemark.sources.tables import MarketTables

_PRICES = ["open", "high", "low", "close", "adj_close", "volume"]


def price_versions(raw: DataFrame, instruments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every delivery of each instrument's daily bars, with the span of time in
    which it was the current one.

    Deliveries of unknown symbols are left out, and those that arrived at the
    same time count as one.  ``accepted`` marks the deliveries that are valid
    bars; ``valid_to`` is NULL for the last one."""
    deliveries = raw.select(clean_code("symbol").alias("clean_symbol"), "trade_date", *_PRICES, "loaded_at", "vendor")
    inst = instruments.select("instrument_id", F.col("symbol").alias("clean_symbol"), "exchange")
    days = open_days(calendar).select("exchange", F.col("cal_date").alias("trade_date"), F.lit(True).alias("is_open"))
    rows = (latest_per_key(deliveries, ["clean_symbol", "trade_date", "loaded_at"], [])
            .join(inst, "clean_symbol").join(days, ["exchange", "trade_date"], "left"))
    versions = Window.partitionBy("instrument_id", "trade_date").orderBy("loaded_at")
    return rows.select(
        "instrument_id", "trade_date", F.row_number().over(versions).alias("version"),
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(versions).alias("valid_to"),
        reject_reason().isNull().alias("accepted"), *_PRICES)


def prices_as_of(versions: DataFrame, moment) -> DataFrame:
    """The valid bars as they were known at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return versions.where(F.col("accepted") & (F.col("valid_from") <= at)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def backtest(forecasts: DataFrame) -> DataFrame:
    """What holding the instruments forecast to rise would have earned.

    ``forecasts`` have the keys of a model, ``as_of_date``, ``predicted_up`` and
    ``next_ret``, the return to the next day.  One row per model and day, with
    the mean return of the positions (0 without any) and of all instruments,
    both compounded, and the fall from the highest equity so far.  There are no
    trading costs."""
    up = F.col("predicted_up") == 1
    days = forecasts.groupBy(*MODEL_KEYS, "as_of_date").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(up).alias("positions"),
        F.coalesce(F.avg(F.when(up, F.col("next_ret"))), F.lit(0.0)).alias("strategy_return"),
        F.avg("next_ret").alias("market_return"))
    # A window holds a model's days, however many instruments there are.
    so_far = (Window.partitionBy(*MODEL_KEYS).orderBy("as_of_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.withColumn("equity", F.product(1 + F.col("strategy_return")).over(so_far))
            .withColumn("market_equity", F.product(1 + F.col("market_return")).over(so_far))
            .withColumn("drawdown", F.col("equity") / F.greatest(F.lit(1.0), F.max("equity").over(so_far)) - 1))


def group_index(returns: DataFrame, group: str, order: str = "trade_date") -> DataFrame:
    """An equally weighted index per group from its members' returns, chained
    from 100, with the indicators of a price series.

    A day counts the members that have a return then; days without any are
    skipped."""
    days = returns.where(F.col("ret").isNotNull()).groupBy(group, order).agg(
        F.count(F.lit(1)).alias("members"), F.avg("ret").alias("index_return"))
    so_far = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = stage(days.withColumn("index_level", 100 * F.product(1 + F.col("index_return")).over(so_far)))
    smooth = recursive_indicators(levels, key=group, order=order, close="index_level", high="index_level", low="index_level")
    _, upper, lower = bollinger("index_level", 20, 2.0, group, order)
    return (levels.withColumns({"sma_20": sma("index_level", 20, group, order), "bb_upper": upper, "bb_lower": lower})
            .join(smooth, [group, order])
            .select(group, order, "members", "index_return", "index_level", "sma_20", F.col("ema").alias("ema_20"),
                    F.col("rsi").alias("rsi_14"), "macd", "macd_signal", "macd_hist", "bb_upper", "bb_lower"))


def distributions(rows: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """Box-plot statistics and a histogram of each column over all rows.

    One row per ``feature``; ``bin_counts`` has one entry if all values are
    equal.  Without values there are only counts."""
    long = stage(rows.select(*[F.col(c).cast("double").alias(c) for c in columns])
                 .unpivot([], columns, "feature", "value"))
    counts = long.groupBy("feature").agg(F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"),
                                         F.min("value").alias("min"), F.max("value").alias("max"))
    boxes = box_statistics(long, "feature", "value").drop("n")
    shapes = (equal_width_histogram(long, "feature", "value", bins).groupBy("feature")
              .agg(F.sort_array(F.collect_list(F.struct("bin", "count"))).getField("count").alias("bin_counts")))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return (names.join(counts, "feature", "left").join(boxes, "feature", "left").join(shapes, "feature", "left")
            .fillna(0, ["n", "missing", "outliers"])
            .select("feature", "n", "missing", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker",
                    "outliers", "bin_counts"))


# ---------------------------------------------------------------- jobs


def price_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each daily bar, with the span in which it was
    current."""
    t = MarketTables(spark, root)
    return price_versions(t.daily_prices, t.instruments, t.exchange_calendar)


def backtest_forecast_signals(spark: SparkSession, root: str) -> DataFrame:
    """Daily and compounded returns of the stored forecasts, per model version."""
    d = PredictionData(spark, root)
    found = direction(d.prices.adjusted(), d.current(), d.tables.instruments, d.tables.exchange_calendar, "as_of_date")
    return backtest(found.where(F.col("predicted_up").isNotNull() & F.col("up").isNotNull()))


def sector_index_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Equally weighted sector indexes with their indicators."""
    p = PriceData(spark, root)
    sectors = p.instruments.select("instrument_id", F.coalesce("sector", F.lit("unknown")).alias("sector"))
    return group_index(p.valid_returns().join(sectors, "instrument_id"), "sector")


def feature_return_regression(spark: SparkSession, root: str) -> DataFrame:
    """Regression of the next day's return on all standardised features."""
    d = ModelData(spark, root)
    target = d.prices.valid_returns().select("instrument_id", F.col("trade_date").alias("next_date"), F.col("ret").alias("target"))
    rows = (d.scaled().join(d.assignment().select("instrument_id", "trade_date", "next_date"), ["instrument_id", "trade_date"])
            .join(target, ["instrument_id", "next_date"]))
    return ols_regression(stage(rows.select(*Z_FEATURES, "target")), Z_FEATURES, "target").select(
        "term", "coefficient", "std_error", F.col("t").alias("t_value"), "p_value", "n", "r_squared", "rmse")


def feature_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of each model feature over the whole market."""
    return distributions(raw_feature_rows(FeatureData(spark, root).features()), RAW_FEATURES)


# --------------------------------------------------- DuckDB statements

PRICE_VERSIONS_SQL = f"""WITH {PRICE_CTES},
deliveries AS (
  SELECT DISTINCT i.instrument_id, i.exchange, d.trade_date, d.loaded_at, d.open, d.high, d.low, d.close,
         d.adj_close, d.volume
  FROM daily_prices d JOIN instruments i ON i.symbol = upper(trim(d.symbol, ' ' || chr(9) || chr(10) || chr(13))))
SELECT d.instrument_id, d.trade_date, CAST(row_number() OVER v AS INTEGER) AS version,
       d.loaded_at AS valid_from, lead(d.loaded_at) OVER v AS valid_to,
       o.cal_date IS NOT NULL AND d.close IS NOT NULL
         AND least(d.open, d.high, d.low, d.close) > 0
         AND coalesce(d.high >= greatest(d.open, d.low, d.close), true)
         AND coalesce(d.low <= least(d.open, d.close), true) AS accepted,
       d.open, d.high, d.low, d.close, d.adj_close, d.volume
FROM deliveries d LEFT JOIN opendays o ON o.exchange = d.exchange AND o.cal_date = d.trade_date
WINDOW v AS (PARTITION BY d.instrument_id, d.trade_date ORDER BY d.loaded_at)
"""

BACKTEST_SQL = f"""WITH {PREDICTION_CTES},
r AS (SELECT e.*, a1.adjusted_close / a0.adjusted_close - 1 AS r FROM ev e
      JOIN adjusted a0 ON a0.instrument_id = e.instrument_id AND a0.trade_date = e.as_of_date
      JOIN adjusted a1 ON a1.instrument_id = e.instrument_id AND a1.trade_date = e.next_date),
d AS (SELECT model_name, model_version, as_of_date, count(*) AS forecasts,
             count(*) FILTER (WHERE predicted_up = 1) AS positions,
             coalesce(avg(r) FILTER (WHERE predicted_up = 1), 0) AS strategy_return, avg(r) AS market_return
      FROM r GROUP BY ALL),
e AS (SELECT *, product(1 + strategy_return) OVER w AS equity, product(1 + market_return) OVER w AS market_equity
      FROM d WINDOW w AS (PARTITION BY model_name, model_version ORDER BY as_of_date))
SELECT *, equity / greatest(1, max(equity) OVER (PARTITION BY model_name, model_version ORDER BY as_of_date)) - 1 AS drawdown
FROM e
"""
