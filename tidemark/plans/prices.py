"""Daily price jobs: from vendor deliveries to the clean, adjusted series.

The clean price table is the base of every daily analysis.  Deliveries are
matched to instruments by their normalised symbol, the latest delivery per
instrument and day wins, and only bars that pass the validity rules are kept;
the rest go to a quarantine table with the first rule they break.

Scale notes: deliveries and bars grow with instruments x days.  Instruments
and the exchange calendar are dimension tables joined by key, so Spark's size
check broadcasts them when they are small and falls back to a shuffle join
otherwise.  Per-instrument windows hold one instrument's daily history, which
is bounded by the calendar span rather than by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import clip, ratio
from tidemark.functions.text import clean_code, clean_label
from tidemark.operators.dedup import latest_per_key
from tidemark.session import stage
from tidemark.sources.tables import MarketTables

# Validity rules of a delivery, in the order they are checked.
REJECT_REASONS = ("unknown_symbol", "closed_day", "missing_close",
                  "non_positive_price", "inconsistent_range")

# Edges of the fixed price bands: band b covers [edge_b, edge_b+1).
PRICE_BAND_EDGES = (0, 1, 5, 10, 50, 100, 500, 1000, 100000)

# Span of the daily history that the missing-bar report checks.
HISTORY_START = dt.date(2022, 1, 3)
HISTORY_END = dt.date(2024, 3, 28)

BAR_COLUMNS = ["instrument_id", "symbol", "trade_date", "open", "high", "low",
               "close", "adj_close", "volume", "loaded_at"]


def open_days(calendar: DataFrame) -> DataFrame:
    """(exchange, cal_date) of every open session; duplicate rows collapse."""
    return (calendar.where(F.col("is_open"))
            .select("exchange", "cal_date").distinct())


def current_deliveries(raw: DataFrame) -> DataFrame:
    """The latest delivery per normalised symbol and trade date."""
    normalised = raw.select(
        clean_code("symbol").alias("clean_symbol"), "trade_date", "open",
        "high", "low", "close", "adj_close", "volume", "loaded_at", "vendor")
    return latest_per_key(normalised, ["clean_symbol", "trade_date"],
                          ["loaded_at"])


def reject_reason() -> F.Column:
    """The first validity rule a classified delivery breaks, or NULL."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    non_positive = ((c <= 0) | F.coalesce(o <= 0, F.lit(False))
                    | F.coalesce(h <= 0, F.lit(False))
                    | F.coalesce(l <= 0, F.lit(False)))
    high_low = F.coalesce(h < o, F.lit(False)) | F.coalesce(h < l, F.lit(False)) \
        | F.coalesce(h < c, F.lit(False)) | F.coalesce(l > o, F.lit(False)) \
        | F.coalesce(l > c, F.lit(False))
    return (F.when(F.col("instrument_id").isNull(), "unknown_symbol")
            .when(~F.coalesce(F.col("is_open"), F.lit(False)), "closed_day")
            .when(c.isNull(), "missing_close")
            .when(non_positive, "non_positive_price")
            .when(high_low, "inconsistent_range"))


def classify_deliveries(raw: DataFrame, instruments: DataFrame,
                        calendar: DataFrame) -> DataFrame:
    """Every current delivery with its instrument and its reject reason
    (NULL for a valid bar)."""
    inst = instruments.select("instrument_id", F.col("symbol").alias("clean_symbol"),
                              F.col("symbol").alias("symbol"), "exchange")
    days = open_days(calendar).select(
        "exchange", F.col("cal_date").alias("trade_date"),
        F.lit(True).alias("is_open"))
    return (current_deliveries(raw)
            .join(inst, "clean_symbol", "left")
            .join(days, ["exchange", "trade_date"], "left")
            .withColumn("reason", reject_reason()))


def clean_daily_bars(raw: DataFrame, instruments: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """The clean price table: one valid current bar per instrument and day."""
    return (classify_deliveries(raw, instruments, calendar)
            .where(F.col("reason").isNull()).select(*BAR_COLUMNS))


def quarantined_deliveries(raw: DataFrame, instruments: DataFrame,
                           calendar: DataFrame) -> DataFrame:
    """Current deliveries that fail a rule, with the first rule failed."""
    return (classify_deliveries(raw, instruments, calendar)
            .where(F.col("reason").isNotNull())
            .select(F.col("clean_symbol").alias("symbol"), "trade_date",
                    "loaded_at", "reason"))


def symbol_map(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each raw vendor spelling with its clean ticker and instrument."""
    spellings = raw.select(F.col("symbol").alias("raw_symbol")).distinct()
    inst = instruments.select(F.col("symbol").alias("clean_symbol"), "instrument_id")
    return (spellings.withColumn("clean_symbol", clean_code("raw_symbol"))
            .join(inst, "clean_symbol", "left")
            .select("raw_symbol", "clean_symbol", "instrument_id",
                    (F.col("clean_symbol") != F.col("raw_symbol")).alias("changed")))


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with every price field and the volume present."""
    return (bars.where(F.col("open").isNotNull() & F.col("high").isNotNull()
                       & F.col("low").isNotNull() & F.col("close").isNotNull()
                       & F.col("volume").isNotNull())
            .select("instrument_id", "trade_date", "open", "high", "low",
                    "close", "adj_close", "volume"))


def fill_volume_with_median(bars: DataFrame) -> DataFrame:
    """Missing volumes replaced by the instrument's exact median volume."""
    medians = bars.groupBy("instrument_id").agg(
        F.percentile("volume", 0.5).alias("median_volume"))
    return (bars.select("instrument_id", "trade_date", "volume")
            .join(medians, "instrument_id", "left")
            .select("instrument_id", "trade_date",
                    F.coalesce(F.col("volume"),
                               F.round("median_volume").cast("long")).alias("volume"),
                    (F.col("volume").isNull()
                     & F.col("median_volume").isNotNull()).alias("filled")))


def price_band(close: F.Column, edges=PRICE_BAND_EDGES) -> tuple[F.Column, F.Column]:
    """Band index and label of a price on fixed left-closed edges; the last
    band also holds its upper edge."""
    band = None
    for b in range(len(edges) - 1):
        lo, hi = edges[b], edges[b + 1]
        last = b == len(edges) - 2
        inside = (close >= lo) & ((close <= hi) if last else (close < hi))
        band = F.when(inside, F.lit(b)) if band is None else band.when(inside, F.lit(b))
    band = band.cast("int")
    labels = F.array(*[F.lit(f"[{edges[b]},{edges[b + 1]}"
                             + ("]" if b == len(edges) - 2 else ")"))
                       for b in range(len(edges) - 1)])
    return band, F.try_element_at(labels, band + 1)


def banded_closes(bars: DataFrame) -> DataFrame:
    band, label = price_band(F.col("close"))
    return bars.select("instrument_id", "trade_date", "close",
                       band.alias("band"), label.alias("band_label"))


def current_actions(actions: DataFrame) -> DataFrame:
    """The valid announcement per instrument, action type and ex-date."""
    normalised = actions.select(
        "action_id", "instrument_id", clean_label("action_type").alias("action_type"),
        "ex_date", "split_ratio", "cash_amount", "currency", "announced_at")
    return latest_per_key(normalised, ["instrument_id", "action_type", "ex_date"],
                          ["announced_at", "action_id"])


def adjusted_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjusted closes.

    Bars and current actions of an instrument are laid out on one date axis.
    A window in date order gives each dividend the close of the last bar
    before its ex-date; a second window in reverse date order multiplies the
    terms of all actions after each bar.  Both windows are partitioned by
    instrument, so they hold one instrument's daily history at a time.
    """
    bar_rows = bars.select(
        "instrument_id", F.col("trade_date").alias("d"), F.lit(0).alias("is_action"),
        "close", F.lit(None).cast("string").alias("action_type"),
        F.lit(None).cast("double").alias("split_ratio"),
        F.lit(None).cast("double").alias("cash_amount"))
    action_rows = actions.select(
        "instrument_id", F.col("ex_date").alias("d"), F.lit(1).alias("is_action"),
        F.lit(None).cast("double").alias("close"), "action_type", "split_ratio",
        "cash_amount")
    rows = bar_rows.unionByName(action_rows)
    # An action on day d sorts before the bar of day d, so "last bar before
    # the ex-date" excludes the bar on the ex-date itself.
    forward = (Window.partitionBy("instrument_id")
               .orderBy(F.col("d"), F.col("is_action").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prior_close = F.last("close", ignorenulls=True).over(forward)
    rows = rows.withColumn("prior_close", F.when(F.col("is_action") == 1, prior_close))
    term = (F.when(F.col("is_action") == 0, F.lit(1.0))
            .when(F.col("action_type") == "split", F.try_divide(F.lit(1.0), F.col("split_ratio")))
            .when((F.col("action_type") == "dividend") & F.col("cash_amount").isNotNull()
                  & F.col("prior_close").isNotNull(),
                  F.lit(1.0) - F.try_divide(F.col("cash_amount"), F.col("prior_close")))
            .otherwise(F.lit(1.0)))
    # In reverse order the bar of day d sorts before an action on day d, so
    # the running product covers actions strictly after the bar.
    backward = (Window.partitionBy("instrument_id")
                .orderBy(F.col("d").desc(), F.col("is_action"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("adj_factor", F.product(term).over(backward))
    return (rows.where(F.col("is_action") == 0)
            .select("instrument_id", F.col("d").alias("trade_date"), "close",
                    "adj_factor",
                    (F.col("close") * F.col("adj_factor")).alias("adjusted_close")))


def simple_returns(adjusted: DataFrame) -> DataFrame:
    """Change and simple return of the adjusted close from the previous bar."""
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    prev = F.lag("adjusted_close").over(w)
    return (adjusted.select("instrument_id", "trade_date", "adjusted_close",
                            prev.alias("prev_close"))
            .withColumn("change", F.col("adjusted_close") - F.col("prev_close"))
            .withColumn("ret", ratio("change", "prev_close")))


def next_open_days(calendar: DataFrame) -> DataFrame:
    """(exchange, day, next_date): the first open day strictly after each
    calendar day of each exchange.  The calendar lists every day, open or
    not, so the mapping is dense and later joins are equi-joins."""
    days = calendar.select("exchange", "cal_date", "is_open").distinct()
    after = (Window.partitionBy("exchange").orderBy("cal_date")
             .rowsBetween(1, Window.unboundedFollowing))
    return days.select(
        "exchange", F.col("cal_date").alias("day"),
        F.min(F.when(F.col("is_open"), F.col("cal_date"))).over(after).alias("next_date"))


def direction(adjusted: DataFrame, keys: DataFrame, instruments: DataFrame,
              calendar: DataFrame, date_col: str) -> DataFrame:
    """Attach next_date (next open day of the instrument's exchange after
    ``date_col``) and whether the adjusted close rises from ``date_col`` to
    it; NULL when either bar is missing.  ``next_ret`` is the return between
    the two."""
    nxt = next_open_days(calendar)
    today = adjusted.select("instrument_id", F.col("trade_date").alias(date_col),
                            F.col("adjusted_close").alias("_c0"))
    later = adjusted.select("instrument_id", F.col("trade_date").alias("next_date"),
                            F.col("adjusted_close").alias("_c1"))
    return (keys.join(instruments.select("instrument_id", "exchange"), "instrument_id", "left")
            .join(nxt.withColumnRenamed("day", date_col), ["exchange", date_col], "left")
            .join(today, ["instrument_id", date_col], "left")
            .join(later, ["instrument_id", "next_date"], "left")
            .withColumn("up", F.when(F.col("_c0").isNotNull() & F.col("_c1").isNotNull(),
                                     (F.col("_c1") > F.col("_c0")).cast("int")))
            .withColumn("next_ret", F.try_divide("_c1", "_c0") - 1)
            .drop("exchange", "_c0", "_c1"))


def instrument_open_days(spans: DataFrame, instruments: DataFrame,
                         calendar: DataFrame) -> DataFrame:
    """Open days of each instrument's exchange within its ``[start, end]``.

    ``spans`` holds (instrument_id, start, end).  Dates are generated per
    instrument and equi-joined to the calendar on (exchange, date), which
    keeps the join key selective instead of joining on the few exchanges.
    """
    days = open_days(calendar).withColumnRenamed("cal_date", "trade_date")
    return (spans.join(instruments.select("instrument_id", "exchange"), "instrument_id")
            .where(F.col("start") <= F.col("end"))
            .select("instrument_id", "exchange",
                    F.explode(F.sequence("start", "end")).alias("trade_date"))
            .join(days, ["exchange", "trade_date"]))


def gap_filled(bars: DataFrame, instruments: DataFrame,
               calendar: DataFrame) -> DataFrame:
    """One close per open day between an instrument's first and last bar,
    carrying the last close over days without a bar."""
    spans = bars.groupBy("instrument_id").agg(
        F.min("trade_date").alias("start"), F.max("trade_date").alias("end"))
    grid = instrument_open_days(spans, instruments, calendar)
    joined = grid.join(bars.select("instrument_id", "trade_date", "close"),
                       ["instrument_id", "trade_date"], "left")
    w = (Window.partitionBy("instrument_id").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        "instrument_id", "trade_date",
        F.last("close", ignorenulls=True).over(w).alias("close"),
        F.col("close").isNull().alias("filled"))


def missing_bars(bars: DataFrame, quarantine: DataFrame, instruments: DataFrame,
                 calendar: DataFrame, start=HISTORY_START,
                 end=HISTORY_END) -> DataFrame:
    """Open days within the listing and the history span without a clean bar,
    flagged when a delivery for the day was rejected."""
    spans = instruments.select(
        "instrument_id",
        F.greatest(F.col("listed_on"), F.lit(start)).alias("start"),
        F.when(F.col("delisted_on").isNotNull(),
               F.least(F.lit(end), F.date_sub("delisted_on", 1)))
        .otherwise(F.lit(end)).alias("end"))
    grid = instrument_open_days(spans, instruments, calendar)
    absent = grid.join(bars.select("instrument_id", "trade_date"),
                       ["instrument_id", "trade_date"], "left_anti")
    rejected = (quarantine.join(instruments.select("instrument_id", "symbol"), "symbol")
                .select("instrument_id", "trade_date", F.lit(True).alias("q")).distinct())
    return (absent.join(rejected, ["instrument_id", "trade_date"], "left")
            .select("instrument_id", "trade_date",
                    F.coalesce(F.col("q"), F.lit(False)).alias("quarantined")))


def trailing_dividend_yield(bars: DataFrame, actions: DataFrame,
                            instruments: DataFrame, days: int = 365) -> DataFrame:
    """Dividends with ex-date in the ``days`` up to the last bar, over its
    close.  Dividends in a currency other than the instrument's are left out."""
    last = bars.groupBy("instrument_id").agg(
        F.max(F.struct("trade_date", "close")).alias("b")).select(
        "instrument_id", F.col("b.trade_date").alias("last_date"),
        F.col("b.close").alias("last_close"))
    inst = instruments.select("instrument_id", F.col("currency").alias("inst_currency"))
    divs = (actions.where((F.col("action_type") == "dividend")
                          & F.col("cash_amount").isNotNull())
            .join(inst, "instrument_id")
            .where(F.col("currency").isNull()
                   | (F.col("currency") == F.col("inst_currency")))
            .select("instrument_id", "ex_date", "cash_amount"))
    in_window = (last.join(divs, "instrument_id")
                 .where((F.col("ex_date") > F.date_sub("last_date", days))
                        & (F.col("ex_date") <= F.col("last_date")))
                 .groupBy("instrument_id").agg(F.sum("cash_amount").alias("dividends")))
    return (last.join(in_window, "instrument_id", "left")
            .select("instrument_id", "last_date",
                    F.coalesce("dividends", F.lit(0.0)).alias("dividends"),
                    ratio(F.coalesce("dividends", F.lit(0.0)), "last_close").alias("yield")))


def calendar_features(bars: DataFrame, instruments: DataFrame,
                      calendar: DataFrame) -> DataFrame:
    """Calendar attributes of each bar's date; month_end marks the last open
    day of the month on the instrument's exchange."""
    month_last = (open_days(calendar)
                  .groupBy("exchange", F.trunc("cal_date", "month").alias("m"))
                  .agg(F.max("cal_date").alias("last_open")))
    return (bars.select("instrument_id", "trade_date",
                        F.trunc("trade_date", "month").alias("m"))
            .join(instruments.select("instrument_id", "exchange"), "instrument_id")
            .join(month_last, ["exchange", "m"], "left")
            .select("instrument_id", "trade_date",
                    F.year("trade_date").alias("year"),
                    F.quarter("trade_date").alias("quarter"),
                    F.month("trade_date").alias("month"),
                    F.dayofmonth("trade_date").alias("day"),
                    F.weekday("trade_date").alias("weekday"),
                    F.weekofyear("trade_date").alias("iso_week"),
                    F.coalesce(F.col("trade_date") >= F.col("last_open"),
                               F.lit(True)).alias("month_end")))


def price_transforms(returns: DataFrame, bars: DataFrame) -> DataFrame:
    """Log, root, absolute and clipped transforms of price, volume and return."""
    vol = F.col("volume").cast("double")
    return (returns.select("instrument_id", "trade_date", "ret")
            .join(bars.select("instrument_id", "trade_date", "close", "volume"),
                  ["instrument_id", "trade_date"])
            .select("instrument_id", "trade_date",
                    F.when(F.col("close") > 0, F.ln("close")).alias("log_close"),
                    F.when(vol > -1, F.log1p(vol)).alias("log1p_volume"),
                    F.when(vol >= 0, F.sqrt(vol)).alias("sqrt_volume"),
                    F.abs("ret").alias("abs_ret"),
                    clip(F.col("ret"), -0.1, 0.1).alias("clipped_ret")))


def melted_bars(bars: DataFrame) -> DataFrame:
    """Long form: one row per bar and price field, NULL values kept."""
    return bars.unpivot(["instrument_id", "trade_date"],
                        ["open", "high", "low", "close", "adj_close"],
                        "field", "value")


def pivot_closes(bars: DataFrame, symbols: list[str]) -> DataFrame:
    """One row per date, one close column per listed symbol."""
    return (bars.where(F.col("symbol").isin(symbols))
            .groupBy("trade_date").pivot("symbol", symbols)
            .agg(F.first("close")))


class PriceData:
    """Derived daily price datasets over one root folder, built once per job.
    ``deliveries`` take the place of the folder's vendor prices."""

    def __init__(self, spark: SparkSession, root: str, deliveries: DataFrame | None = None):
        self.tables = MarketTables(spark, root)
        if deliveries is not None:
            self.tables.use("daily_prices", deliveries)
        self._memo: dict[str, DataFrame] = {}
        self._staged: set[str] = set()

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def staged(self, name: str) -> DataFrame:
        """The dataset of that name, written once and read back; what is derived
        from it afterwards starts there."""
        if name not in self._staged:
            self._memo[name] = stage(getattr(self, name)())
            self._staged.add(name)
        return self._memo[name]

    @property
    def instruments(self) -> DataFrame:
        return self.tables.instruments

    @property
    def calendar(self) -> DataFrame:
        return self.tables.exchange_calendar

    def bars(self) -> DataFrame:
        t = self.tables
        return self._get("bars", lambda: clean_daily_bars(
            t.daily_prices, t.instruments, t.exchange_calendar))

    def quarantine(self) -> DataFrame:
        t = self.tables
        return self._get("quarantine", lambda: quarantined_deliveries(
            t.daily_prices, t.instruments, t.exchange_calendar))

    def actions(self) -> DataFrame:
        return self._get("actions", lambda: current_actions(self.tables.corporate_actions))

    def adjusted(self) -> DataFrame:
        return self._get("adjusted", lambda: adjusted_closes(self.bars(), self.actions()))

    def returns(self) -> DataFrame:
        return self._get("returns", lambda: simple_returns(self.adjusted()))

    def valid_returns(self) -> DataFrame:
        """Returns with a non-NULL ret, the input of return statistics."""
        return self.returns().where(F.col("ret").isNotNull()).select(
            "instrument_id", "trade_date", "ret")


# ---------------------------------------------------------------- jobs


def load_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Clean price table: valid current vendor bars per instrument and day."""
    return PriceData(spark, root).bars()


def quarantine_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current vendor deliveries rejected by the price load, with reasons."""
    return PriceData(spark, root).quarantine()


def normalize_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each raw vendor symbol spelling with its clean ticker and instrument."""
    t = MarketTables(spark, root)
    return symbol_map(t.daily_prices, t.instruments)


def drop_incomplete_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars that have every price field and the volume."""
    return complete_bars(PriceData(spark, root).bars())


def fill_missing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with missing volumes filled by the instrument's median volume."""
    return fill_volume_with_median(PriceData(spark, root).bars())


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each clean close assigned to a fixed price band for band-level breakdowns."""
    return banded_closes(PriceData(spark, root).bars())


def current_corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """The one valid announcement per instrument, action type and ex-date."""
    return PriceData(spark, root).actions()


def adjusted_close_series(spark: SparkSession, root: str) -> DataFrame:
    """Closes back-adjusted for later splits and cash dividends."""
    return PriceData(spark, root).adjusted()


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily change and simple return of the adjusted close per instrument."""
    return PriceData(spark, root).returns()


def gap_filled_closes(spark: SparkSession, root: str) -> DataFrame:
    """A close per open exchange day, carrying the last close over missing bars."""
    p = PriceData(spark, root)
    return gap_filled(p.bars(), p.instruments, p.calendar)


def missing_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Open days of listed instruments without a clean bar, flagged when rejected."""
    p = PriceData(spark, root)
    return missing_bars(p.bars(), p.quarantine(), p.instruments, p.calendar)


def dividend_yield_trailing(spark: SparkSession, root: str) -> DataFrame:
    """Trailing twelve-month dividend yield at each instrument's last bar."""
    p = PriceData(spark, root)
    return trailing_dividend_yield(p.bars(), p.actions(), p.instruments)


def calendar_features_bars(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of each bar's date, including month end on its exchange."""
    p = PriceData(spark, root)
    return calendar_features(p.bars(), p.instruments, p.calendar)


def log_price_features(spark: SparkSession, root: str) -> DataFrame:
    """Log, root, absolute and clipped transforms of price, volume and return."""
    p = PriceData(spark, root)
    return price_transforms(p.returns(), p.bars())


def melt_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars in long form, one row per price field."""
    return melted_bars(PriceData(spark, root).bars())


def vendor_rejections(classified: DataFrame) -> DataFrame:
    """Per vendor and delivery month: current deliveries, how many each rule
    rejected, and the rejected share."""
    month = F.trunc("trade_date", "month").alias("month")
    per_rule = (classified.where(F.col("reason").isNotNull())
                .groupBy("vendor", month, "reason").agg(F.count(F.lit(1)).alias("rejected")))
    totals = classified.groupBy("vendor", month).agg(F.count(F.lit(1)).alias("deliveries"))
    return (per_rule.join(totals, ["vendor", "month"])
            .select("vendor", "month", "reason", "rejected", "deliveries",
                    (F.col("rejected") / F.col("deliveries")).alias("rejected_share")))


def vendor_rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each vendor's current deliveries break each rule, per month."""
    t = MarketTables(spark, root)
    return vendor_rejections(classify_deliveries(t.daily_prices, t.instruments,
                                                 t.exchange_calendar))


# The four most traded symbols, shown side by side on the price chart.
HOT_SYMBOLS = ["QXA", "ZEPH", "MLVN", "KIRU"]


def pivot_hot_closes(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of the four most traded symbols side by side."""
    return pivot_closes(PriceData(spark, root).bars(), HOT_SYMBOLS)


# --------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables (one view per table) that state the
# same results independently; the test suite compares each job with them.

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

PRICE_CTES = f"""
opendays AS (SELECT DISTINCT exchange, cal_date FROM exchange_calendar WHERE is_open),
cur AS (
  SELECT upper(trim(symbol, {_WS})) AS clean_symbol, trade_date, open, high, low,
         close, adj_close, volume, loaded_at, vendor
  FROM daily_prices
  QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol, {_WS})), trade_date
                             ORDER BY loaded_at DESC) = 1),
classified AS (
  SELECT c.*, i.instrument_id, i.symbol, i.exchange,
    CASE WHEN i.instrument_id IS NULL THEN 'unknown_symbol'
         WHEN o.cal_date IS NULL THEN 'closed_day'
         WHEN c.close IS NULL THEN 'missing_close'
         WHEN c.close <= 0 OR c.open <= 0 OR c.high <= 0 OR c.low <= 0
           THEN 'non_positive_price'
         WHEN c.high < c.open OR c.high < c.low OR c.high < c.close
           OR c.low > c.open OR c.low > c.close THEN 'inconsistent_range'
    END AS reason
  FROM cur c
  LEFT JOIN instruments i ON i.symbol = c.clean_symbol
  LEFT JOIN opendays o ON o.exchange = i.exchange AND o.cal_date = c.trade_date),
bars AS (
  SELECT instrument_id, symbol, trade_date, open, high, low, close, adj_close,
         volume, loaded_at
  FROM classified WHERE reason IS NULL),
quarantine AS (
  SELECT clean_symbol AS symbol, trade_date, loaded_at, reason
  FROM classified WHERE reason IS NOT NULL),
actions AS (
  SELECT action_id, instrument_id, lower(trim(action_type, {_WS})) AS action_type,
         ex_date, split_ratio, cash_amount, currency, announced_at
  FROM corporate_actions
  QUALIFY row_number() OVER (
    PARTITION BY instrument_id, lower(trim(action_type, {_WS})), ex_date
    ORDER BY announced_at DESC, action_id DESC) = 1),
action_terms AS (
  SELECT a.instrument_id, a.ex_date,
    CASE WHEN a.action_type = 'split' THEN 1.0 / a.split_ratio
         WHEN a.action_type = 'dividend' AND a.cash_amount IS NOT NULL
              AND p.close IS NOT NULL THEN 1.0 - a.cash_amount / p.close
         ELSE 1.0 END AS term
  FROM actions a
  ASOF LEFT JOIN bars p ON p.instrument_id = a.instrument_id AND a.ex_date > p.trade_date),
adjusted AS (
  SELECT b.instrument_id, b.trade_date, b.close,
         coalesce(product(t.term), 1.0) AS adj_factor,
         b.close * coalesce(product(t.term), 1.0) AS adjusted_close
  FROM bars b
  LEFT JOIN action_terms t ON t.instrument_id = b.instrument_id AND t.ex_date > b.trade_date
  GROUP BY b.instrument_id, b.trade_date, b.close),
lagged AS (
  SELECT instrument_id, trade_date, adjusted_close,
         lag(adjusted_close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close
  FROM adjusted),
returns AS (
  SELECT instrument_id, trade_date, adjusted_close, prev_close,
         adjusted_close - prev_close AS change,
         (adjusted_close - prev_close) / nullif(prev_close, 0) AS ret
  FROM lagged)
"""

CLEAN_DAILY_BARS_SQL = f"WITH {PRICE_CTES} SELECT * FROM bars"

QUARANTINED_DELIVERIES_SQL = f"WITH {PRICE_CTES} SELECT * FROM quarantine"

SYMBOL_MAP_SQL = f"""
SELECT s.raw_symbol, s.clean_symbol, i.instrument_id,
       s.clean_symbol <> s.raw_symbol AS changed
FROM (SELECT DISTINCT symbol AS raw_symbol, upper(trim(symbol, {_WS})) AS clean_symbol
      FROM daily_prices) s
LEFT JOIN instruments i ON i.symbol = s.clean_symbol
"""

COMPLETE_BARS_SQL = f"""WITH {PRICE_CTES}
SELECT instrument_id, trade_date, open, high, low, close, adj_close, volume FROM bars
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL
"""

FILLED_VOLUME_SQL = f"""WITH {PRICE_CTES},
med AS (SELECT instrument_id, quantile_cont(volume, 0.5) AS m FROM bars GROUP BY 1)
SELECT b.instrument_id, b.trade_date,
       coalesce(b.volume, CAST(round(m.m) AS BIGINT)) AS volume,
       b.volume IS NULL AND m.m IS NOT NULL AS filled
FROM bars b LEFT JOIN med m USING (instrument_id)
"""

PRICE_BANDS_SQL = f"""WITH {PRICE_CTES},
banded AS (
  SELECT instrument_id, trade_date, close,
    CASE WHEN close >= 0 AND close < 1 THEN 0 WHEN close >= 1 AND close < 5 THEN 1
         WHEN close >= 5 AND close < 10 THEN 2 WHEN close >= 10 AND close < 50 THEN 3
         WHEN close >= 50 AND close < 100 THEN 4 WHEN close >= 100 AND close < 500 THEN 5
         WHEN close >= 500 AND close < 1000 THEN 6
         WHEN close >= 1000 AND close <= 100000 THEN 7 END AS band
  FROM bars)
SELECT instrument_id, trade_date, close, CAST(band AS INTEGER) AS band,
  CASE band WHEN 0 THEN '[0,1)' WHEN 1 THEN '[1,5)' WHEN 2 THEN '[5,10)'
            WHEN 3 THEN '[10,50)' WHEN 4 THEN '[50,100)' WHEN 5 THEN '[100,500)'
            WHEN 6 THEN '[500,1000)' WHEN 7 THEN '[1000,100000]' END AS band_label
FROM banded
"""

CURRENT_ACTIONS_SQL = f"WITH {PRICE_CTES} SELECT * FROM actions"

ADJUSTED_CLOSES_SQL = f"WITH {PRICE_CTES} SELECT * FROM adjusted"

SIMPLE_RETURNS_SQL = f"WITH {PRICE_CTES} SELECT * FROM returns"

GAP_FILLED_SQL = f"""WITH {PRICE_CTES},
spans AS (SELECT instrument_id, min(trade_date) AS s, max(trade_date) AS e
          FROM bars GROUP BY 1),
grid AS (
  SELECT sp.instrument_id, o.cal_date AS trade_date
  FROM spans sp JOIN instruments i USING (instrument_id)
  JOIN opendays o ON o.exchange = i.exchange AND o.cal_date BETWEEN sp.s AND sp.e)
SELECT g.instrument_id, g.trade_date,
       last_value(b.close IGNORE NULLS) OVER (
         PARTITION BY g.instrument_id ORDER BY g.trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       b.close IS NULL AS filled
FROM grid g LEFT JOIN bars b USING (instrument_id, trade_date)
"""

MISSING_BARS_SQL = f"""WITH {PRICE_CTES},
grid AS (
  SELECT i.instrument_id, o.cal_date AS trade_date
  FROM instruments i JOIN opendays o ON o.exchange = i.exchange
  WHERE o.cal_date >= greatest(i.listed_on, DATE '2022-01-03')
    AND o.cal_date <= DATE '2024-03-28'
    AND (i.delisted_on IS NULL OR o.cal_date < i.delisted_on))
SELECT g.instrument_id, g.trade_date,
       EXISTS (SELECT 1 FROM quarantine q JOIN instruments i2 ON i2.symbol = q.symbol
               WHERE i2.instrument_id = g.instrument_id
                 AND q.trade_date = g.trade_date) AS quarantined
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.instrument_id = g.instrument_id
                  AND b.trade_date = g.trade_date)
"""

DIVIDEND_YIELD_SQL = f"""WITH {PRICE_CTES},
last AS (SELECT instrument_id, max(trade_date) AS last_date,
                arg_max(close, trade_date) AS last_close FROM bars GROUP BY 1),
divs AS (
  SELECT l.instrument_id, sum(a.cash_amount) AS d
  FROM last l JOIN actions a ON a.instrument_id = l.instrument_id
  JOIN instruments i ON i.instrument_id = l.instrument_id
  WHERE a.action_type = 'dividend' AND a.cash_amount IS NOT NULL
    AND (a.currency IS NULL OR a.currency = i.currency)
    AND a.ex_date > l.last_date - INTERVAL 365 DAY AND a.ex_date <= l.last_date
  GROUP BY 1)
SELECT l.instrument_id, l.last_date, coalesce(d.d, 0.0) AS dividends,
       coalesce(d.d, 0.0) / nullif(l.last_close, 0) AS yield
FROM last l LEFT JOIN divs d USING (instrument_id)
"""

CALENDAR_FEATURES_SQL = f"""WITH {PRICE_CTES},
month_last AS (SELECT exchange, date_trunc('month', cal_date) AS m,
                      max(cal_date) AS last_open FROM opendays GROUP BY 1, 2)
SELECT b.instrument_id, b.trade_date,
       CAST(year(b.trade_date) AS INTEGER) AS year,
       CAST(quarter(b.trade_date) AS INTEGER) AS quarter,
       CAST(month(b.trade_date) AS INTEGER) AS month,
       CAST(day(b.trade_date) AS INTEGER) AS day,
       CAST(isodow(b.trade_date) - 1 AS INTEGER) AS weekday,
       CAST(weekofyear(b.trade_date) AS INTEGER) AS iso_week,
       coalesce(b.trade_date >= ml.last_open, true) AS month_end
FROM bars b JOIN instruments i USING (instrument_id)
LEFT JOIN month_last ml ON ml.exchange = i.exchange
  AND ml.m = date_trunc('month', b.trade_date)
"""

PRICE_TRANSFORMS_SQL = f"""WITH {PRICE_CTES}
SELECT r.instrument_id, r.trade_date,
       CASE WHEN b.close > 0 THEN ln(b.close) END AS log_close,
       CASE WHEN b.volume > -1 THEN ln(1 + b.volume) END AS log1p_volume,
       CASE WHEN b.volume >= 0 THEN sqrt(b.volume) END AS sqrt_volume,
       abs(r.ret) AS abs_ret,
       CASE WHEN r.ret IS NOT NULL THEN least(greatest(r.ret, -0.1), 0.1) END AS clipped_ret
FROM returns r JOIN bars b USING (instrument_id, trade_date)
"""

MELTED_BARS_SQL = f"""WITH {PRICE_CTES}
SELECT instrument_id, trade_date, field, value FROM (
  SELECT instrument_id, trade_date, 'open' AS field, open AS value FROM bars
  UNION ALL SELECT instrument_id, trade_date, 'high', high FROM bars
  UNION ALL SELECT instrument_id, trade_date, 'low', low FROM bars
  UNION ALL SELECT instrument_id, trade_date, 'close', close FROM bars
  UNION ALL SELECT instrument_id, trade_date, 'adj_close', adj_close FROM bars)
"""

HOT_CLOSES_SQL = f"""WITH {PRICE_CTES}
SELECT trade_date,
       max(close) FILTER (WHERE symbol = 'QXA') AS "QXA",
       max(close) FILTER (WHERE symbol = 'ZEPH') AS "ZEPH",
       max(close) FILTER (WHERE symbol = 'MLVN') AS "MLVN",
       max(close) FILTER (WHERE symbol = 'KIRU') AS "KIRU"
FROM bars WHERE symbol IN ('QXA', 'ZEPH', 'MLVN', 'KIRU')
GROUP BY trade_date
"""

VENDOR_REJECTIONS_SQL = f"""WITH {PRICE_CTES},
m AS (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS month FROM classified),
t AS (SELECT vendor, month, count(*) AS deliveries FROM m GROUP BY 1, 2)
SELECT m.vendor, m.month, m.reason, count(*) AS rejected, t.deliveries,
       count(*) / t.deliveries AS rejected_share
FROM m JOIN t USING (vendor, month) WHERE m.reason IS NOT NULL
GROUP BY m.vendor, m.month, m.reason, t.deliveries
"""
