"""Jobs on the trade feed as a whole: price trends trade by trade, and how late
trades arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import monday_of, utc_date
from tidemark.operators.long_series import cut_series, previous_value, smooth
from tidemark.plans.trades import TradeData, distinct_trades
from tidemark.session import job_store, stage
from tidemark.sources.tables import MarketTables

#: Accuracy of the stored delay summaries; a rank is off by about 0.2%.
SKETCH_SIZE = 2000


def price_trend(trades: DataFrame, n: int = 1000) -> DataFrame:
    """Smoothed price and volatility of each instrument after every trade.

    A series runs over the whole feed in order of execution.  ``volatility`` is
    the root of the smoothed squared log return from trade to trade."""
    by, order = ["instrument_id"], ["exec_ts", "trade_id"]
    rows = cut_series(trades.where("price > 0").select("trade_id", "instrument_id", "exec_ts", "price"), by, order)
    moves = previous_value(rows, by, order, "price", "before").withColumn(
        "move", F.pow(F.ln(F.col("price") / F.col("before")), 2))
    return smooth(stage(moves), by, order, {"trend": ("price", n), "variance": ("move", n)}).select(
        "trade_id", "instrument_id", "exec_ts", "price", "trend", F.sqrt("variance").alias("volatility"))


def delay_summaries(trades: DataFrame) -> DataFrame:
    """One mergeable summary of the delays in microseconds per venue and UTC
    day of execution."""
    delay = F.unix_micros("received_ts") - F.unix_micros("exec_ts")
    return (distinct_trades(trades.select("trade_id", "venue", "exec_ts", "received_ts"))
            .groupBy("venue", utc_date("exec_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(delay, SKETCH_SIZE).alias("delays")))


def delay_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles per venue and day, week and month, from the daily summaries
    alone."""
    start = lambda period, day: F.struct(F.lit(period).alias("period"), day.cast("date").alias("period_start"))
    periods = F.inline(F.array(start("day", F.col("day")), start("week", monday_of("day")),
                               start("month", F.trunc("day", "month"))))
    merged = (summaries.select("venue", "n", "delays", periods).groupBy("venue", "period", "period_start")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("delays").alias("delays")))
    return merged.select("venue", "period", "period_start", "n", *[
        F.kll_sketch_get_quantile_bigint("delays", F.lit(p / 100)).alias(f"p{p}") for p in (50, 95, 99)])


# ---------------------------------------------------------------- jobs


def trade_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Price trend and volatility after every corrected trade."""
    return price_trend(TradeData(spark, root).corrected())


def feed_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of the feed's delay; the daily summaries are stored."""
    path = job_store(spark, root, "feed_delays")
    delay_summaries(MarketTables(spark, root).trades).write.mode("overwrite").parquet(path)
    return delay_percentiles(spark.read.parquet(path))
