"""Trade-feed jobs: corrections, sessions, bars, turnover and feed quality.

The trade table is the largest input.  Every job here either aggregates
with mergeable aggregates (partial aggregation on the map side absorbs hot
instruments such as the broad market fund) or joins it by key to dimension
tables whose size Spark checks before choosing a broadcast.  Per-trade
statistics are computed by aggregating per group and joining the small
result back, never by a window that would pull a hot group into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_label
from tidemark.functions.time import seconds_between, utc_date, utc_floor
from tidemark.operators.bars import ohlcv_aggregates
from tidemark.operators.dedup import distinct_by, latest_per_key
from tidemark.plans.prices import PRICE_CTES, PriceData
from tidemark.session import stage
from tidemark.sources.tables import MarketTables

# First and last session day of the trade window.
TRADE_WINDOW_START = dt.date(2024, 3, 4)
TRADE_WINDOW_END = dt.date(2024, 3, 28)

TRADE_COLUMNS = ["trade_id", "instrument_id", "symbol", "venue", "exec_ts",
                 "price", "quantity", "side", "conditions", "received_ts"]

# Lateness buckets of the feed: (label, exclusive upper bound in seconds).
LATENESS_BUCKETS = (("under_1s", 1), ("1s_to_1min", 60), ("1min_to_1h", 3600),
                    ("1h_to_1d", 86400))
LATENESS_OVER = "over_1d"


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id; replayed copies are identical rows."""
    return distinct_by(trades, ["trade_id"])


def deciding_corrections(corrections: DataFrame) -> DataFrame:
    """The correction that decides each trade: latest corrected_at, ties to
    the greater correction_id."""
    normalised = corrections.withColumn("action", clean_label("action"))
    return latest_per_key(normalised, ["trade_id"], ["corrected_at", "correction_id"])


def apply_corrections(trades: DataFrame, corrections: DataFrame) -> DataFrame:
    """Trades as last corrected: cancels removed, amends applied."""
    decide = deciding_corrections(corrections).select(
        "trade_id", "action", "new_price", "new_quantity")
    amend = F.col("action") == "amend"
    return (distinct_trades(trades)
            .join(decide, "trade_id", "left")
            .where(F.col("action").isNull() | (F.col("action") != "cancel"))
            .select("trade_id", "instrument_id", "symbol", "venue", "exec_ts",
                    F.when(amend, F.coalesce("new_price", "price"))
                    .otherwise(F.col("price")).alias("price"),
                    F.when(amend, F.coalesce("new_quantity", "quantity"))
                    .otherwise(F.col("quantity")).alias("quantity"),
                    "side", "conditions", "received_ts",
                    F.coalesce(amend, F.lit(False)).alias("amended")))


def correction_counts(trades: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per instrument and UTC exec date: distinct trades, how many end
    cancelled or amended by their deciding correction, and those rates."""
    decide = deciding_corrections(corrections).select("trade_id", "action")
    rows = (distinct_trades(trades).select("trade_id", "instrument_id", "exec_ts")
            .join(decide, "trade_id", "left"))
    return (rows.groupBy("instrument_id", utc_date("exec_ts").alias("exec_date"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(F.col("action") == "cancel").alias("cancelled"),
                 F.count_if(F.col("action") == "amend").alias("amended"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("trades"))
            .withColumn("amend_rate", F.col("amended") / F.col("trades")))


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades with a positive price and a positive, known quantity."""
    return trades.where((F.col("price") > 0) & F.col("quantity").isNotNull()
                        & (F.col("quantity") > 0))


def session_touch_dates(calendar: DataFrame) -> DataFrame:
    """Open sessions keyed by each UTC date they touch.

    A trade is matched to a session by equi-joining its UTC date to these
    dates and then checking the session bounds, which stays correct for
    sessions that cross midnight UTC.
    """
    return (calendar.where(F.col("is_open") & F.col("open_utc").isNotNull()
                           & F.col("close_utc").isNotNull())
            .select("exchange", F.col("cal_date").alias("session_date"),
                    "open_utc", "close_utc").distinct()
            .withColumn("touch_date",
                        F.explode(F.sequence(utc_date("open_utc"), utc_date("close_utc")))))


def in_session(trades: DataFrame, instruments: DataFrame,
               calendar: DataFrame) -> DataFrame:
    """Trades inside a regular session of their instrument's exchange, with
    the session date and open time; bounds are inclusive."""
    sessions = session_touch_dates(calendar)
    return (trades.join(instruments.select("instrument_id", "exchange"), "instrument_id")
            .withColumn("touch_date", utc_date("exec_ts"))
            .join(sessions, ["exchange", "touch_date"])
            .where((F.col("exec_ts") >= F.col("open_utc"))
                   & (F.col("exec_ts") <= F.col("close_utc")))
            .drop("touch_date"))


def session_trade_rows(trades: DataFrame) -> DataFrame:
    return trades.select(
        "trade_id", "instrument_id", "session_date", "price", "quantity",
        (seconds_between("exec_ts", "open_utc") / 60.0).alias("minutes_from_open"))


def daily_trade_bars(session_trades: DataFrame) -> DataFrame:
    """Regular-session OHLCV and VWAP per instrument and session date."""
    return (valid_trades(session_trades)
            .groupBy("instrument_id", "session_date").agg(*ohlcv_aggregates()))


def five_minute_bars(trades: DataFrame, seconds: int = 300) -> DataFrame:
    """OHLCV and VWAP per instrument and UTC-aligned window."""
    return (valid_trades(trades)
            .withColumn("bar_start", utc_floor("exec_ts", seconds))
            .groupBy("instrument_id", "bar_start").agg(*ohlcv_aggregates()))


def vendor_window_bars(bars: DataFrame, start=TRADE_WINDOW_START,
                       end=TRADE_WINDOW_END) -> DataFrame:
    return bars.where(F.col("trade_date").between(F.lit(start), F.lit(end)))


def reconcile_closes(vendor: DataFrame, trade_bars: DataFrame,
                     tolerance: float = 0.005) -> DataFrame:
    """Vendor close against the close built from trades, both sides kept."""
    v = vendor.select("instrument_id", "trade_date", F.col("close").alias("vendor_close"))
    t = trade_bars.select("instrument_id", F.col("session_date").alias("trade_date"),
                          F.col("close").alias("trade_close"))
    rel = F.try_divide(F.abs(F.col("trade_close") - F.col("vendor_close")),
                       F.col("vendor_close"))
    return (v.join(t, ["instrument_id", "trade_date"], "full")
            .withColumn("rel_diff", rel)
            .withColumn("status",
                        F.when(F.col("trade_close").isNull(), "vendor_only")
                        .when(F.col("vendor_close").isNull(), "trades_only")
                        .when(F.col("rel_diff") <= tolerance, "match")
                        .otherwise("mismatch"))
            .select("instrument_id", "trade_date", "vendor_close", "trade_close",
                    "rel_diff", "status"))


def day_set_difference(vendor: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """Instrument-days present on exactly one side."""
    a = vendor.select("instrument_id", "trade_date", F.lit(True).alias("in_a")).distinct()
    b = trade_bars.select("instrument_id", F.col("session_date").alias("trade_date"),
                          F.lit(True).alias("in_b")).distinct()
    return (a.join(b, ["instrument_id", "trade_date"], "full")
            .where(F.col("in_a").isNull() | F.col("in_b").isNull())
            .select("instrument_id", "trade_date",
                    F.when(F.col("in_a"), "vendor_only").otherwise("trades_only")
                    .alias("side")))


def volume_profile(session_trades: DataFrame, instruments: DataFrame,
                   slot_minutes: int = 30) -> DataFrame:
    """Mean share of an instrument-day's quantity per session slot."""
    rows = (session_trades.where(F.col("quantity") > 0)
            .withColumn("slot", F.floor(F.col("minutes_from_open") / slot_minutes).cast("int")))
    per_slot = rows.groupBy("instrument_id", "session_date", "slot").agg(
        F.sum("quantity").alias("q"))
    day = Window.partitionBy("instrument_id", "session_date")
    shares = (per_slot.withColumn("share", F.col("q") / F.sum("q").over(day))
              .join(instruments.select("instrument_id", "exchange"), "instrument_id"))
    days = (shares.select("exchange", "instrument_id", "session_date").distinct()
            .groupBy("exchange").agg(F.count(F.lit(1)).alias("days")))
    return (shares.groupBy("exchange", "slot").agg(F.sum("share").alias("share_sum"))
            .join(days, "exchange")
            .select("exchange", "slot", "days",
                    (F.col("share_sum") / F.col("days")).alias("avg_share")))


def execution_slippage(session_trades: DataFrame, trade_bars: DataFrame,
                       min_quantity: int = 10000) -> DataFrame:
    """Large regular-session trades against their daily VWAP, in bp."""
    big = session_trades.where((F.col("price") > 0) & (F.col("quantity") >= min_quantity))
    return (big.join(trade_bars.select("instrument_id", "session_date", "vwap"),
                     ["instrument_id", "session_date"])
            .select("trade_id", "instrument_id", "session_date", "side", "quantity",
                    "price", "vwap",
                    (F.lit(10000.0) * F.try_divide(F.col("price") - F.col("vwap"),
                                                   F.col("vwap"))).alias("slippage_bps")))


def fx_daily_rates(fx: DataFrame, until: F.Column) -> DataFrame:
    """The fixing in force on each day, per currency.

    Each non-NULL fixing covers the days up to the next one; the last covers
    days up to ``until``.  The result has one row per currency and day, so
    trades find their rate with an equi-join instead of a range join, and
    its size is bounded by currencies x calendar days.
    """
    rates = (fx.where(F.col("usd_per_unit").isNotNull())
             .select("currency", "rate_date", "usd_per_unit")
             .dropDuplicates(["currency", "rate_date"]))
    w = Window.partitionBy("currency").orderBy("rate_date")
    last_day = F.coalesce(F.date_sub(F.lead("rate_date").over(w), 1),
                          F.greatest(F.col("rate_date"), until))
    return (rates.withColumn("last_day", last_day)
            .select("currency", "rate_date", "usd_per_unit",
                    F.explode(F.sequence("rate_date", "last_day")).alias("day")))


def with_usd_rate(df: DataFrame, fx: DataFrame, date_col: str) -> DataFrame:
    """Attach rate_date and usd_per_unit for each row's currency and date.
    US dollars convert at 1 with no rate_date.  The last fixing of a currency
    stays in force for all later dates."""
    rates = (fx_daily_rates(fx, F.lit(None).cast("date")).withColumnRenamed("day", date_col))
    last = (fx.where(F.col("usd_per_unit").isNotNull()).groupBy("currency")
            .agg(F.max(F.struct("rate_date", "usd_per_unit")).alias("last_fixing")))
    after = F.col(date_col) > F.col("last_fixing.rate_date")
    joined = (df.join(rates, ["currency", date_col], "left").join(last, "currency", "left")
              .withColumns({c: F.when(after, F.col(f"last_fixing.{c}")).otherwise(F.col(c))
                            for c in ("rate_date", "usd_per_unit")}).drop("last_fixing"))
    usd = F.col("currency") == "USD"
    return (joined
            .withColumn("rate_date", F.when(usd, F.lit(None).cast("date"))
                        .otherwise(F.col("rate_date")))
            .withColumn("usd_per_unit", F.when(usd, F.lit(1.0))
                        .otherwise(F.col("usd_per_unit"))))


def fx_staleness(fx: DataFrame) -> DataFrame:
    """For each currency and weekday between its first and last usable
    fixing: the fixing in force, its age in days, and whether the day had
    a fixing of its own."""
    rates = fx_daily_rates(fx, F.lit(None).cast("date"))
    own = (fx.where(F.col("usd_per_unit").isNotNull())
           .select("currency", F.col("rate_date").alias("day"),
                   F.lit(True).alias("has_fixing")).distinct())
    return (rates.where(F.weekday("day") < 5)
            .join(own, ["currency", "day"], "left")
            .select("currency", "day", "rate_date", "usd_per_unit",
                    F.datediff("day", "rate_date").alias("stale_days"),
                    F.coalesce("has_fixing", F.lit(False)).alias("has_fixing")))


def daily_turnover(trades: DataFrame, instruments: DataFrame, fx: DataFrame) -> DataFrame:
    """Traded notional per instrument and UTC day, local and in dollars."""
    local = (valid_trades(trades)
             .groupBy("instrument_id", utc_date("exec_ts").alias("exec_date"))
             .agg(F.sum(F.col("price") * F.col("quantity")).alias("notional_local"))
             .join(instruments.select("instrument_id", "currency"), "instrument_id"))
    return (with_usd_rate(local, fx, "exec_date")
            .select("instrument_id", "exec_date", "currency", "notional_local",
                    "rate_date", "usd_per_unit",
                    (F.col("notional_local") * F.col("usd_per_unit")).alias("notional_usd")))


def trades_in_usd(trades: DataFrame, instruments: DataFrame, fx: DataFrame) -> DataFrame:
    """Valid trades with their dollar notional; trades without a rate drop."""
    rows = (valid_trades(trades)
            .withColumn("exec_date", utc_date("exec_ts"))
            .join(instruments.select("instrument_id", "currency", "exchange", "sector",
                                     "asset_class"), "instrument_id"))
    return (with_usd_rate(rows, fx, "exec_date")
            .where(F.col("usd_per_unit").isNotNull())
            .withColumn("notional_usd",
                        F.col("price") * F.col("quantity") * F.col("usd_per_unit")))


def sector_turnover(usd_trades: DataFrame) -> DataFrame:
    return (usd_trades
            .withColumn("sector", F.coalesce("sector", F.lit("unknown")))
            .groupBy("sector", "exec_date")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.countDistinct("instrument_id").alias("instruments"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("notional_usd").alias("notional_usd"),
                 F.avg("notional_usd").alias("mean_usd"),
                 F.stddev_samp("notional_usd").alias("std_usd"),
                 F.min("notional_usd").alias("min_usd"),
                 F.max("notional_usd").alias("max_usd")))


# Dimensions a dashboard dropdown can break turnover down by.
BREAKDOWN_DIMENSIONS = ("exchange", "sector", "asset_class", "venue")


def turnover_by_dimension(usd_trades: DataFrame,
                          dimensions=BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Turnover per category of every dimension, from one scan.

    Trades are summed by all dimensions at once, and only those few sums are
    expanded into one (dimension, category) row per dimension.
    """
    cells = usd_trades.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("trades"),
                                                F.sum("notional_usd").alias("notional_usd"))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.coalesce(F.col(d), F.lit("unknown")).alias("category"))
                      for d in dimensions])
    return (cells.select(F.inline(pairs), "trades", "notional_usd")
            .groupBy("dimension", "category")
            .agg(F.sum("trades").alias("trades"), F.sum("notional_usd").alias("notional_usd")))


def condition_counts(trades: DataFrame) -> DataFrame:
    """Trades carrying each condition; plain trades count as 'regular'.

    Trades are counted per combination of conditions in one pass; the total
    and the single conditions come from those few counts."""
    conds = F.when(F.size(F.coalesce("conditions", F.array())) > 0,
                   F.array_distinct("conditions")).otherwise(F.array(F.lit("regular")))
    sets = stage(distinct_trades(trades).groupBy(conds.alias("conditions"))
                 .agg(F.count(F.lit(1)).alias("trades")))
    total = sets.agg(F.sum("trades")).scalar()
    return (sets.select(F.explode("conditions").alias("condition"), "trades")
            .groupBy("condition").agg(F.sum("trades").alias("trades"))
            .select("condition", "trades", (F.col("trades") / total).alias("share")))


def venue_shares(trades: DataFrame) -> DataFrame:
    per_venue = (valid_trades(trades)
                 .groupBy(utc_date("exec_ts").alias("exec_date"), "venue")
                 .agg(F.count(F.lit(1)).alias("trades"),
                      F.sum("quantity").alias("quantity")))
    day = Window.partitionBy("exec_date")
    return per_venue.select(
        "exec_date", "venue", "trades", "quantity",
        (F.col("trades") / F.sum("trades").over(day)).alias("trade_share"),
        (F.col("quantity") / F.sum("quantity").over(day)).alias("quantity_share"))


def lateness_report(trades: DataFrame) -> DataFrame:
    delay = seconds_between("received_ts", "exec_ts")
    bucket = None
    for label, bound in LATENESS_BUCKETS:
        bucket = F.when(delay < bound, label) if bucket is None \
            else bucket.when(delay < bound, label)
    bucket = bucket.otherwise(LATENESS_OVER)
    flagged = F.coalesce(F.array_contains("conditions", "late_report"), F.lit(False))
    return (distinct_trades(trades)
            .groupBy(utc_date("exec_ts").alias("exec_date"), bucket.alias("lateness"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(flagged).alias("flagged")))


def session_hours(calendar: DataFrame, start=TRADE_WINDOW_START,
                  end=TRADE_WINDOW_END) -> DataFrame:
    """Whole UTC hours overlapping each open session in the window."""
    first = utc_floor("open_utc", 3600)
    last = utc_floor(F.timestamp_micros(F.unix_micros("close_utc") - 1), 3600)
    return (calendar.where(F.col("is_open") & F.col("cal_date").between(F.lit(start), F.lit(end))
                           & (F.col("close_utc") > F.col("open_utc")))
            .select("exchange", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))
                    .alias("hour_start"))
            .distinct())


def hourly_counts(trades: DataFrame, instruments: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    """Trades and volume per instrument and session hour, zero hours kept."""
    valid = valid_trades(trades).withColumn("hour_start", utc_floor("exec_ts", 3600))
    counts = stage(valid.groupBy("instrument_id", "hour_start").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("volume")))
    active = (counts.select("instrument_id").distinct()
              .join(instruments.select("instrument_id", "exchange"), "instrument_id"))
    grid = active.join(session_hours(calendar), "exchange")
    return (grid.join(counts, ["instrument_id", "hour_start"], "left")
            .select("instrument_id", "hour_start",
                    F.coalesce("trades", F.lit(0)).alias("trades"),
                    F.coalesce("volume", F.lit(0)).alias("volume")))


def top_by_turnover(turnover: DataFrame, instruments: DataFrame, k: int = 10) -> DataFrame:
    """The k instruments with the largest dollar turnover per day.

    The ``row_number() <= k`` filter lets Spark keep only k rows per day in
    each task before the shuffle (window group limit)."""
    w = Window.partitionBy("exec_date").orderBy(F.col("notional_usd").desc(),
                                                F.col("instrument_id"))
    return (turnover.where(F.col("notional_usd").isNotNull())
            .select("exec_date", "instrument_id", "notional_usd",
                    F.row_number().over(w).alias("position"))
            .where(F.col("position") <= k)
            .join(instruments.select("instrument_id", "symbol"), "instrument_id")
            .select("exec_date", F.col("position").cast("int"), "instrument_id",
                    "symbol", "notional_usd"))


def spike_outliers(trades: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trades whose price is more than ``threshold`` population deviations
    from their instrument-day mean."""
    rows = trades.where(F.col("price") > 0).withColumn("exec_date", utc_date("exec_ts"))
    stats = rows.groupBy("instrument_id", "exec_date").agg(
        F.avg("price").alias("group_mean"), F.stddev_pop("price").alias("sd"))
    z = (F.col("price") - F.col("group_mean")) / F.col("sd")
    return (rows.join(stats.where(F.col("sd") > 0), ["instrument_id", "exec_date"])
            .select("trade_id", "instrument_id", "exec_date", "price", "group_mean",
                    z.alias("z"))
            .where(F.abs("z") > threshold))


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of trade size per instrument.

    ``percentile_approx`` keeps a bounded-size summary per group that merges
    across tasks; with ``accuracy`` = 10000 its rank error is at most n/10000.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (valid_trades(trades).groupBy("instrument_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("instrument_id", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def distinct_instruments_estimate(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct instruments per venue and day."""
    return (trades.groupBy("venue", utc_date("exec_ts").alias("exec_date"))
            .agg(F.approx_count_distinct("instrument_id", rsd).alias("instruments")))


def most_traded_symbols(trades: DataFrame, k: int = 20) -> DataFrame:
    """The k symbols with the most distinct trades.

    Counts are exact: trades are de-duplicated by id, counted per symbol
    with map-side partial aggregation, and the k largest are taken with a
    per-task top-k before the final merge.
    """
    return (distinct_trades(trades).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("trades"))
            .orderBy(F.col("trades").desc(), F.col("symbol")).limit(k))


class TradeData:
    """Derived trade datasets over one root folder, built once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = MarketTables(spark, root)
        self.prices = PriceData(spark, root)
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def corrected(self) -> DataFrame:
        t = self.tables
        return self._get("corrected", lambda: apply_corrections(
            t.trades, t.trade_corrections))

    def in_session(self) -> DataFrame:
        t = self.tables
        return self._get("in_session", lambda: in_session(
            self.corrected(), t.instruments, t.exchange_calendar))

    def daily_bars(self) -> DataFrame:
        return self._get("daily_bars", lambda: daily_trade_bars(self.in_session()))

    def turnover(self) -> DataFrame:
        t = self.tables
        return self._get("turnover", lambda: daily_turnover(
            self.corrected(), t.instruments, t.fx_rates))

    def usd_trades(self) -> DataFrame:
        t = self.tables
        return self._get("usd_trades", lambda: trades_in_usd(
            self.corrected(), t.instruments, t.fx_rates))


# ---------------------------------------------------------------- jobs


def apply_trade_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trades as last corrected: cancels removed, amends applied."""
    return TradeData(spark, root).corrected()


def enrich_trades(spark: SparkSession, root: str) -> DataFrame:
    """Corrected trades with instrument name, exchange, sector and currency."""
    d = TradeData(spark, root)
    inst = d.tables.instruments.select("instrument_id", "name", "exchange", "sector",
                                       "currency")
    return (d.corrected().join(inst, "instrument_id")
            .select("trade_id", "instrument_id", "symbol", "exec_ts", "price",
                    "quantity", "name", "exchange", "sector", "currency"))


def orphan_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Corrections that refer to trades the feed never delivered."""
    t = MarketTables(spark, root)
    return t.trade_corrections.join(t.trades.select("trade_id"), "trade_id",
                                    "left_anti").select(*t.trade_corrections.columns)


def select_session_trades(spark: SparkSession, root: str) -> DataFrame:
    """Regular-session trades with session date and minutes since the open."""
    return session_trade_rows(TradeData(spark, root).in_session())


def daily_bars_from_trades(spark: SparkSession, root: str) -> DataFrame:
    """Regular-session daily OHLCV and VWAP per instrument from corrected trades."""
    return TradeData(spark, root).daily_bars()


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute OHLCV and VWAP bars per instrument from corrected trades."""
    return five_minute_bars(TradeData(spark, root).corrected())


def reconcile_vendor_close(spark: SparkSession, root: str) -> DataFrame:
    """Vendor close against the close built from trades, per instrument and day."""
    d = TradeData(spark, root)
    return reconcile_closes(vendor_window_bars(d.prices.bars()), d.daily_bars())


def vendor_trade_day_difference(spark: SparkSession, root: str) -> DataFrame:
    """Instrument-days with a vendor bar but no session trades, or the reverse."""
    d = TradeData(spark, root)
    return day_set_difference(vendor_window_bars(d.prices.bars()), d.daily_bars())


def intraday_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average share of daily volume per half-hour session slot and exchange."""
    d = TradeData(spark, root)
    return volume_profile(session_trade_rows(d.in_session()), d.tables.instruments)


def vwap_execution_slippage(spark: SparkSession, root: str) -> DataFrame:
    """Distance of large session trades from their daily VWAP, in basis points."""
    d = TradeData(spark, root)
    return execution_slippage(d.in_session(), d.daily_bars())


def usd_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Daily notional per instrument in its currency and in dollars."""
    return TradeData(spark, root).turnover()


def sector_daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Daily dollar trading statistics per sector."""
    return sector_turnover(TradeData(spark, root).usd_trades())


def turnover_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Dollar turnover per category of each dashboard dimension."""
    return turnover_by_dimension(TradeData(spark, root).usd_trades())


def condition_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of trades carrying each trade condition."""
    return condition_counts(MarketTables(spark, root).trades)


def venue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's share of daily trades and quantity."""
    return venue_shares(TradeData(spark, root).corrected())


def late_trade_report(spark: SparkSession, root: str) -> DataFrame:
    """Trades per execution day and lateness bucket, with flagged late reports."""
    return lateness_report(MarketTables(spark, root).trades)


def hourly_trade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trades and volume per instrument and session hour, zero hours included."""
    d = TradeData(spark, root)
    return hourly_counts(d.corrected(), d.tables.instruments, d.tables.exchange_calendar)


def top_traded_instruments(spark: SparkSession, root: str) -> DataFrame:
    """The ten instruments with the largest dollar turnover each day."""
    d = TradeData(spark, root)
    return top_by_turnover(d.turnover(), d.tables.instruments)


def price_spike_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trades whose price is a z-score outlier for their instrument and day."""
    return spike_outliers(TradeData(spark, root).corrected())


def approx_trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile trade size per instrument."""
    return trade_size_quantiles(TradeData(spark, root).corrected())


def approx_distinct_instruments_by_venue(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct instruments per venue and day."""
    return distinct_instruments_estimate(MarketTables(spark, root).trades)


def correction_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often trades end cancelled or amended, per instrument and day."""
    t = MarketTables(spark, root)
    return correction_counts(t.trades, t.trade_corrections)


def fx_rate_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Age of the FX fixing each weekday's dollar conversion uses."""
    return fx_staleness(MarketTables(spark, root).fx_rates)


def heavy_hitter_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most traded symbols by distinct trades."""
    return most_traded_symbols(MarketTables(spark, root).trades)


# --------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables stating the same results; the test
# suite compares each job with them.

TRADE_CTES = """
dtrades AS (SELECT DISTINCT ON (trade_id) * FROM trades),
decide AS (
  SELECT trade_id, lower(trim(action)) AS action, new_price, new_quantity
  FROM trade_corrections
  QUALIFY row_number() OVER (PARTITION BY trade_id
                             ORDER BY corrected_at DESC, correction_id DESC) = 1),
corrected AS (
  SELECT t.trade_id, t.instrument_id, t.symbol, t.venue, t.exec_ts,
    CASE WHEN d.action = 'amend' THEN coalesce(d.new_price, t.price) ELSE t.price END AS price,
    CASE WHEN d.action = 'amend' THEN coalesce(d.new_quantity, t.quantity)
         ELSE t.quantity END AS quantity,
    t.side, t.conditions, t.received_ts, coalesce(d.action = 'amend', false) AS amended
  FROM dtrades t LEFT JOIN decide d USING (trade_id)
  WHERE d.action IS NULL OR d.action <> 'cancel'),
valid AS (SELECT *, CAST(exec_ts AT TIME ZONE 'UTC' AS DATE) AS exec_date FROM corrected
          WHERE price > 0 AND quantity IS NOT NULL AND quantity > 0),
sessions AS (SELECT DISTINCT exchange, cal_date, open_utc, close_utc
             FROM exchange_calendar WHERE is_open),
sess AS (
  SELECT c.*, i.exchange, s.cal_date AS session_date, s.open_utc, s.close_utc
  FROM corrected c JOIN instruments i USING (instrument_id)
  JOIN sessions s ON s.exchange = i.exchange
   AND c.exec_ts >= s.open_utc AND c.exec_ts <= s.close_utc),
tbars AS (
  SELECT instrument_id, session_date,
         arg_min(price, (exec_ts, trade_id)) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, (exec_ts, trade_id)) AS close,
         CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trade_count,
         sum(price * quantity) / sum(quantity) AS vwap
  FROM sess WHERE price > 0 AND quantity IS NOT NULL AND quantity > 0
  GROUP BY 1, 2),
fx AS (SELECT DISTINCT currency, rate_date, usd_per_unit FROM fx_rates
       WHERE usd_per_unit IS NOT NULL),
turnover AS (
  SELECT l.instrument_id, l.exec_date, i.currency, l.notional_local,
         CASE WHEN i.currency = 'USD' THEN NULL ELSE f.rate_date END AS rate_date,
         CASE WHEN i.currency = 'USD' THEN 1.0 ELSE f.usd_per_unit END AS usd_per_unit,
         l.notional_local * CASE WHEN i.currency = 'USD' THEN 1.0 ELSE f.usd_per_unit END
           AS notional_usd
  FROM (SELECT instrument_id, exec_date, sum(price * quantity) AS notional_local
        FROM valid GROUP BY 1, 2) l
  JOIN instruments i USING (instrument_id)
  ASOF LEFT JOIN fx f ON f.currency = i.currency AND f.rate_date <= l.exec_date),
usd_trades AS (
  SELECT v.*, i.exchange, i.sector, i.asset_class,
         v.price * v.quantity * t.usd_per_unit AS notional_usd
  FROM valid v JOIN instruments i USING (instrument_id)
  JOIN turnover t ON t.instrument_id = v.instrument_id AND t.exec_date = v.exec_date
  WHERE t.usd_per_unit IS NOT NULL)
"""

CORRECTED_TRADES_SQL = f"WITH {TRADE_CTES} SELECT * FROM corrected"

ENRICHED_TRADES_SQL = f"""WITH {TRADE_CTES}
SELECT c.trade_id, c.instrument_id, c.symbol, c.exec_ts, c.price, c.quantity,
       i.name, i.exchange, i.sector, i.currency
FROM corrected c JOIN instruments i USING (instrument_id)
"""

ORPHAN_CORRECTIONS_SQL = """
SELECT * FROM trade_corrections c
WHERE NOT EXISTS (SELECT 1 FROM trades t WHERE t.trade_id = c.trade_id)
"""

SESSION_TRADES_SQL = f"""WITH {TRADE_CTES}
SELECT trade_id, instrument_id, session_date, price, quantity,
       (epoch_us(exec_ts) - epoch_us(open_utc)) / 60000000.0 AS minutes_from_open
FROM sess
"""

DAILY_TRADE_BARS_SQL = f"WITH {TRADE_CTES} SELECT * FROM tbars"

FIVE_MINUTE_BARS_SQL = f"""WITH {TRADE_CTES}
SELECT instrument_id, to_timestamp(floor(epoch_us(exec_ts) / 300000000) * 300) AS bar_start,
       arg_min(price, (exec_ts, trade_id)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (exec_ts, trade_id)) AS close,
       CAST(sum(quantity) AS BIGINT) AS volume, count(*) AS trade_count,
       sum(price * quantity) / sum(quantity) AS vwap
FROM valid GROUP BY 1, 2
"""

RECONCILE_CLOSES_SQL = f"""WITH {TRADE_CTES},
{PRICE_CTES},
v AS (SELECT instrument_id, trade_date, close AS vendor_close FROM bars
      WHERE trade_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-28'),
t AS (SELECT instrument_id, session_date AS trade_date, close AS trade_close FROM tbars),
j AS (SELECT coalesce(v.instrument_id, t.instrument_id) AS instrument_id,
             coalesce(v.trade_date, t.trade_date) AS trade_date, vendor_close, trade_close,
             abs(trade_close - vendor_close) / nullif(vendor_close, 0) AS rel_diff
      FROM v FULL JOIN t ON v.instrument_id = t.instrument_id AND v.trade_date = t.trade_date)
SELECT *, CASE WHEN trade_close IS NULL THEN 'vendor_only'
               WHEN vendor_close IS NULL THEN 'trades_only'
               WHEN rel_diff <= 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM j
"""

DAY_DIFFERENCE_SQL = f"""WITH {TRADE_CTES},
{PRICE_CTES},
a AS (SELECT instrument_id, trade_date FROM bars
      WHERE trade_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-28'),
b AS (SELECT instrument_id, session_date AS trade_date FROM tbars)
SELECT *, 'vendor_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'trades_only' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

VOLUME_PROFILE_SQL = f"""WITH {TRADE_CTES},
r AS (SELECT instrument_id, exchange, session_date,
             CAST(floor((epoch_us(exec_ts) - epoch_us(open_utc)) / 60000000.0 / 30) AS INTEGER)
               AS slot, quantity
      FROM sess WHERE quantity > 0),
ps AS (SELECT instrument_id, exchange, session_date, slot, sum(quantity) AS q
       FROM r GROUP BY ALL),
sh AS (SELECT *, q / sum(q) OVER (PARTITION BY instrument_id, session_date) AS share FROM ps),
days AS (SELECT exchange, count(*) AS days FROM (SELECT DISTINCT exchange, instrument_id,
         session_date FROM sh) GROUP BY 1)
SELECT sh.exchange, sh.slot, d.days, sum(share) / d.days AS avg_share
FROM sh JOIN days d USING (exchange) GROUP BY sh.exchange, sh.slot, d.days
"""

SLIPPAGE_SQL = f"""WITH {TRADE_CTES}
SELECT s.trade_id, s.instrument_id, s.session_date, s.side, s.quantity, s.price, b.vwap,
       10000.0 * (s.price - b.vwap) / nullif(b.vwap, 0) AS slippage_bps
FROM sess s JOIN tbars b USING (instrument_id, session_date)
WHERE s.price > 0 AND s.quantity >= 10000
"""

DAILY_TURNOVER_SQL = f"WITH {TRADE_CTES} SELECT * FROM turnover"

SECTOR_TURNOVER_SQL = f"""WITH {TRADE_CTES}
SELECT coalesce(sector, 'unknown') AS sector, exec_date, count(*) AS trades,
       count(DISTINCT instrument_id) AS instruments, CAST(sum(quantity) AS BIGINT) AS quantity,
       sum(notional_usd) AS notional_usd, avg(notional_usd) AS mean_usd,
       stddev_samp(notional_usd) AS std_usd, min(notional_usd) AS min_usd,
       max(notional_usd) AS max_usd
FROM usd_trades GROUP BY 1, 2
"""

TURNOVER_BY_DIMENSION_SQL = f"""WITH {TRADE_CTES}
SELECT 'exchange' AS dimension, coalesce(exchange, 'unknown') AS category, count(*) AS trades,
       sum(notional_usd) AS notional_usd FROM usd_trades GROUP BY 1, 2
UNION ALL SELECT 'sector', coalesce(sector, 'unknown'), count(*), sum(notional_usd)
  FROM usd_trades GROUP BY 1, 2
UNION ALL SELECT 'asset_class', coalesce(asset_class, 'unknown'), count(*), sum(notional_usd)
  FROM usd_trades GROUP BY 1, 2
UNION ALL SELECT 'venue', coalesce(venue, 'unknown'), count(*), sum(notional_usd)
  FROM usd_trades GROUP BY 1, 2
"""

CONDITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (trade_id) trade_id, conditions FROM trades),
e AS (SELECT trade_id, unnest(CASE WHEN len(coalesce(conditions, [])) > 0
                                   THEN list_distinct(conditions) ELSE ['regular'] END)
             AS condition FROM d)
SELECT condition, count(*) AS trades, count(*) / (SELECT count(*) FROM d) AS share
FROM e GROUP BY 1
"""

VENUE_SHARES_SQL = f"""WITH {TRADE_CTES},
p AS (SELECT exec_date, venue, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM valid GROUP BY 1, 2)
SELECT exec_date, venue, trades, quantity,
       trades / sum(trades) OVER (PARTITION BY exec_date) AS trade_share,
       quantity / sum(quantity) OVER (PARTITION BY exec_date) AS quantity_share
FROM p
"""

LATENESS_SQL = """
WITH d AS (SELECT DISTINCT ON (trade_id) * FROM trades),
b AS (SELECT CAST(exec_ts AT TIME ZONE 'UTC' AS DATE) AS exec_date,
        CASE WHEN epoch_us(received_ts) - epoch_us(exec_ts) < 1000000 THEN 'under_1s'
             WHEN epoch_us(received_ts) - epoch_us(exec_ts) < 60000000 THEN '1s_to_1min'
             WHEN epoch_us(received_ts) - epoch_us(exec_ts) < 3600000000 THEN '1min_to_1h'
             WHEN epoch_us(received_ts) - epoch_us(exec_ts) < 86400000000 THEN '1h_to_1d'
             ELSE 'over_1d' END AS lateness,
        coalesce(list_contains(conditions, 'late_report'), false) AS flagged
      FROM d)
SELECT exec_date, lateness, count(*) AS trades, count(*) FILTER (WHERE flagged) AS flagged
FROM b GROUP BY 1, 2
"""

HOURLY_COUNTS_SQL = f"""WITH {TRADE_CTES},
hours AS (
  SELECT DISTINCT exchange, unnest(generate_series(
      to_timestamp(floor(epoch_us(open_utc) / 3600000000) * 3600),
      to_timestamp(floor((epoch_us(close_utc) - 1) / 3600000000) * 3600),
      INTERVAL 1 HOUR)) AS hour_start
  FROM exchange_calendar
  WHERE is_open AND cal_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-28'
    AND close_utc > open_utc),
active AS (SELECT DISTINCT v.instrument_id, i.exchange FROM valid v
           JOIN instruments i USING (instrument_id)),
counts AS (SELECT instrument_id,
                  to_timestamp(floor(epoch_us(exec_ts) / 3600000000) * 3600) AS hour_start,
                  count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS volume
           FROM valid GROUP BY 1, 2)
SELECT a.instrument_id, h.hour_start, coalesce(c.trades, 0) AS trades,
       coalesce(c.volume, 0) AS volume
FROM active a JOIN hours h USING (exchange)
LEFT JOIN counts c ON c.instrument_id = a.instrument_id AND c.hour_start = h.hour_start
"""

TOP_TURNOVER_SQL = f"""WITH {TRADE_CTES},
r AS (SELECT exec_date, instrument_id, notional_usd,
             row_number() OVER (PARTITION BY exec_date
                                ORDER BY notional_usd DESC, instrument_id) AS position
      FROM turnover WHERE notional_usd IS NOT NULL)
SELECT r.exec_date, CAST(r.position AS INTEGER) AS position, r.instrument_id, i.symbol,
       r.notional_usd
FROM r JOIN instruments i USING (instrument_id) WHERE position <= 10
"""

SPIKE_OUTLIERS_SQL = f"""WITH {TRADE_CTES},
r AS (SELECT *, CAST(exec_ts AT TIME ZONE 'UTC' AS DATE) AS exec_date FROM corrected
      WHERE price > 0),
s AS (SELECT instrument_id, exec_date, avg(price) AS group_mean, stddev_pop(price) AS sd
      FROM r GROUP BY 1, 2)
SELECT r.trade_id, r.instrument_id, r.exec_date, r.price, s.group_mean,
       (r.price - s.group_mean) / s.sd AS z
FROM r JOIN s USING (instrument_id, exec_date)
WHERE s.sd > 0 AND abs((r.price - s.group_mean) / s.sd) > 3
"""

DISTINCT_INSTRUMENTS_SQL = """
SELECT venue, CAST(exec_ts AT TIME ZONE 'UTC' AS DATE) AS exec_date,
       count(DISTINCT instrument_id) AS instruments
FROM trades GROUP BY 1, 2
"""

MOST_TRADED_SQL = """
SELECT symbol, count(*) AS trades FROM (SELECT DISTINCT ON (trade_id) * FROM trades)
GROUP BY 1 ORDER BY trades DESC, symbol LIMIT 20
"""

FX_STALENESS_SQL = """
WITH fx AS (SELECT DISTINCT currency, rate_date, usd_per_unit FROM fx_rates
            WHERE usd_per_unit IS NOT NULL),
span AS (SELECT currency, min(rate_date) AS a, max(rate_date) AS b FROM fx GROUP BY 1),
days AS (SELECT currency, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
         FROM span)
SELECT d.currency, d.day, f.rate_date, f.usd_per_unit,
       CAST(d.day - f.rate_date AS INTEGER) AS stale_days,
       EXISTS (SELECT 1 FROM fx g WHERE g.currency = d.currency AND g.rate_date = d.day)
         AS has_fixing
FROM days d ASOF JOIN fx f ON f.currency = d.currency AND f.rate_date <= d.day
WHERE isodow(d.day) <= 5
"""

CORRECTION_RATES_SQL = f"""WITH {TRADE_CTES},
r AS (SELECT t.instrument_id, CAST(t.exec_ts AT TIME ZONE 'UTC' AS DATE) AS exec_date, d.action
      FROM dtrades t LEFT JOIN decide d USING (trade_id))
SELECT instrument_id, exec_date, count(*) AS trades,
       count(*) FILTER (WHERE action = 'cancel') AS cancelled,
       count(*) FILTER (WHERE action = 'amend') AS amended,
       count(*) FILTER (WHERE action = 'cancel') / count(*) AS cancel_rate,
       count(*) FILTER (WHERE action = 'amend') / count(*) AS amend_rate
FROM r GROUP BY 1, 2
"""
