"""Statistics of daily returns: summaries, chart aggregates, correlations,
regressions and tests.

Everything is an aggregation.  Per-instrument statistics hold at most one
instrument's history per group; statistics over large groups (sectors,
exchanges, the whole table) use mergeable aggregates, and exact quantiles
and ranks over them use the two-level prefix sums of
``tidemark.operators.ranking`` instead of one window over the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import student_t_two_sided_p
from tidemark.operators.statistics import (
    box_statistics,
    correlation_matrix,
    density_grid,
    equal_width_histogram,
    pearson,
    welch_test,
)
from tidemark.plans.features import FeatureData, volume_average
from tidemark.plans.prices import PRICE_CTES, PriceData
from tidemark.session import stage

# The broad market fund that returns are compared with.
MARKET_SYMBOL = "QXA"


def summary_statistics(returns: DataFrame) -> DataFrame:
    """Count, missing count, moments, range and quartiles of ret per
    instrument.  A group is one instrument's history, so its exact
    percentiles fit in one task."""
    r = F.col("ret")
    m2 = F.var_pop(r)
    q = F.percentile(r, [0.25, 0.5, 0.75])
    stats = returns.groupBy("instrument_id").agg(
        F.count(r).alias("count"), F.count_if(r.isNull()).alias("missing"),
        F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
        F.min(r).alias("min"), q.alias("q"), F.max(r).alias("max"),
        F.when(m2 > 0, F.skewness(r)).alias("skewness"),
        F.when(m2 > 0, F.kurtosis(r)).alias("kurtosis"))
    return stats.select("instrument_id", "count", "missing", "mean", "std", "min",
                        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                        F.col("q")[2].alias("q3"), "max", "skewness", "kurtosis")


def market_pairs(returns: DataFrame, instruments: DataFrame,
                 market_symbol: str = MARKET_SYMBOL) -> DataFrame:
    """Each other instrument's ret paired with the market fund's ret on the
    same date.  The market series has one row per date."""
    market = instruments.where(F.col("symbol") == market_symbol).select("instrument_id")
    mret = returns.join(market, "instrument_id").select(
        "trade_date", F.col("ret").alias("market_ret"))
    others = returns.join(market, "instrument_id", "left_anti")
    return others.join(mret, "trade_date")


def market_correlation(pairs: DataFrame, min_pairs: int = 20) -> DataFrame:
    return pairs.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n"), pearson("ret", "market_ret").alias("corr")
    ).withColumn("corr", F.when(F.col("n") >= min_pairs, F.col("corr")))


def market_regression(pairs: DataFrame, min_pairs: int = 20) -> DataFrame:
    """OLS of ret on market_ret with the usual inference per instrument."""
    g = pairs.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("ret", "market_ret").alias("sxx"),
        F.regr_sxy("ret", "market_ret").alias("sxy"),
        F.regr_syy("ret", "market_ret").alias("syy"),
        F.regr_avgx("ret", "market_ret").alias("mx"),
        F.regr_avgy("ret", "market_ret").alias("my"))
    ok = (F.col("n") >= min_pairs) & (F.col("sxx") > 0)
    beta = F.try_divide(F.col("sxy"), F.col("sxx"))
    sse = F.col("syy") - beta * F.col("sxy")
    se = F.sqrt(F.try_divide(F.greatest(sse, F.lit(0.0)),
                             (F.col("n") - 2) * F.col("sxx")))
    t = F.try_divide(beta, se)
    return g.select(
        "instrument_id", "n",
        F.when(ok, F.col("my") - beta * F.col("mx")).alias("alpha"),
        F.when(ok, beta).alias("beta"),
        F.when(ok, se).alias("beta_se"),
        F.when(ok, t).alias("beta_t"),
        F.when(ok, student_t_two_sided_p(t, (F.col("n") - 2).cast("double"))).alias("beta_p"),
        F.when(ok, 1 - F.try_divide(sse, F.col("syy"))).alias("r_squared"))


def daily_movers(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    rows = returns.join(instruments.select("instrument_id", "exchange"), "instrument_id")
    w = Window.partitionBy("exchange", "trade_date").orderBy(F.col("ret").desc())
    return rows.select("exchange", "trade_date", "instrument_id", "ret",
                       F.rank().over(w).cast("int").alias("rank"),
                       F.dense_rank().over(w).cast("int").alias("dense_rank"),
                       F.percent_rank().over(w).alias("pct_rank"))


def breadth(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    rows = returns.join(instruments.select("instrument_id", "exchange"), "instrument_id")
    return (rows.groupBy("exchange", "trade_date")
            .agg(F.count_if(F.col("ret") > 0).alias("advancers"),
                 F.count_if(F.col("ret") < 0).alias("decliners"),
                 F.count_if(F.col("ret") == 0).alias("unchanged"))
            .withColumn("ad_ratio", F.try_divide(F.col("advancers").cast("double"),
                                                 F.col("decliners"))))


def with_exchange(df: DataFrame, instruments: DataFrame) -> DataFrame:
    return df.join(instruments.select("instrument_id", "exchange"), "instrument_id")


# ---------------------------------------------------------------- jobs


def describe_returns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of daily returns per instrument."""
    return summary_statistics(PriceData(spark, root).returns())


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of daily returns per exchange, empty bins included."""
    p = PriceData(spark, root)
    return equal_width_histogram(with_exchange(p.valid_returns(), p.instruments),
                                 "exchange", "ret", 50)


def return_box_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics per sector; the returns are staged once because the
    quantile and whisker steps read them in several branches."""
    p = PriceData(spark, root)
    rows = p.valid_returns().join(
        p.instruments.select("instrument_id",
                             F.coalesce("sector", F.lit("unknown")).alias("sector")),
        "instrument_id").select("sector", "ret")
    return box_statistics(stage(rows), "sector", "ret")


def volume_return_density(spark: SparkSession, root: str) -> DataFrame:
    """2-D counts of daily return against log volume."""
    p = PriceData(spark, root)
    rows = (p.valid_returns()
            .join(p.bars().select("instrument_id", "trade_date", "volume"),
                  ["instrument_id", "trade_date"])
            .where(F.col("volume") > 0)
            .select(F.col("ret").alias("x"), F.log10(F.col("volume").cast("double")).alias("y")))
    return density_grid(rows, "x", "y", 20)


FEATURE_CORRELATION_COLUMNS = ["ret_1d", "rsi_14", "macd_hist", "volume_rel"]


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlations between the daily features."""
    d = FeatureData(spark, root)
    vol = volume_average(d.bars()).select(
        "instrument_id", "trade_date", F.col("rel_volume").alias("volume_rel"))
    rows = d.features().join(vol, ["instrument_id", "trade_date"], "left")
    return correlation_matrix(rows, FEATURE_CORRELATION_COLUMNS)


def correlation_to_market(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each instrument's returns with the market fund's."""
    p = PriceData(spark, root)
    return market_correlation(market_pairs(p.valid_returns(), p.instruments))


def market_beta(spark: SparkSession, root: str) -> DataFrame:
    """OLS of each instrument's return on the market fund's return, with inference."""
    p = PriceData(spark, root)
    return market_regression(market_pairs(p.valid_returns(), p.instruments))


def weekday_return_t_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch t-test of Monday against Friday returns per exchange."""
    p = PriceData(spark, root)
    rows = with_exchange(p.valid_returns(), p.instruments)
    wd = F.weekday("trade_date")
    return welch_test(rows, "exchange", "ret", wd == 0, wd == 4)


def rank_daily_movers(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each instrument's daily return within its exchange and day."""
    p = PriceData(spark, root)
    return daily_movers(p.valid_returns(), p.instruments)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Advancing, declining and unchanged instruments per exchange and day."""
    p = PriceData(spark, root)
    return breadth(p.valid_returns(), p.instruments)


# --------------------------------------------------- DuckDB statements

RETURN_CTES = f"""{PRICE_CTES},
vr AS (SELECT r.instrument_id, r.trade_date, r.ret, i.exchange,
              coalesce(i.sector, 'unknown') AS sector
       FROM returns r JOIN instruments i USING (instrument_id) WHERE r.ret IS NOT NULL)
"""

SUMMARY_SQL = f"""WITH {RETURN_CTES}
SELECT instrument_id, count(ret) AS count, count(*) FILTER (WHERE ret IS NULL) AS missing,
       avg(ret) AS mean, stddev_samp(ret) AS std, min(ret) AS min,
       quantile_cont(ret, 0.25) AS q1, quantile_cont(ret, 0.5) AS median,
       quantile_cont(ret, 0.75) AS q3, max(ret) AS max,
       CASE WHEN var_pop(ret) > 0 THEN skewness(ret) * (count(ret) - 2)
                                       / sqrt(count(ret) * (count(ret) - 1)) END AS skewness,
       CASE WHEN var_pop(ret) > 0 THEN kurtosis_pop(ret) END AS kurtosis
FROM returns GROUP BY 1
"""

HISTOGRAM_SQL = f"""WITH {RETURN_CTES},
rg AS (SELECT exchange, min(ret) AS lo, max(ret) AS hi, (max(ret) - min(ret)) / 50 AS width
       FROM vr GROUP BY 1),
b AS (SELECT vr.exchange, CASE WHEN rg.width > 0
             THEN least(CAST(floor((vr.ret - rg.lo) / rg.width) AS INTEGER) + 1, 50) ELSE 1 END
               AS bin
      FROM vr JOIN rg USING (exchange)),
c AS (SELECT exchange, bin, count(*) AS count FROM b GROUP BY 1, 2),
g AS (SELECT exchange, lo, hi, width,
             unnest(range(1, CASE WHEN width > 0 THEN 51 ELSE 2 END)) AS bin FROM rg)
SELECT g.exchange, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.width AS lower,
       CASE WHEN g.width > 0 THEN g.lo + g.bin * g.width ELSE g.hi END AS upper,
       coalesce(c.count, 0) AS count
FROM g LEFT JOIN c ON c.exchange = g.exchange AND c.bin = g.bin
"""

BOX_SQL = f"""WITH {RETURN_CTES},
q AS (SELECT sector, count(*) AS n, quantile_cont(ret, 0.25) AS q1,
             quantile_cont(ret, 0.5) AS median, quantile_cont(ret, 0.75) AS q3
      FROM vr GROUP BY 1)
SELECT q.sector, q.n, q.q1, q.median, q.q3,
       min(vr.ret) FILTER (WHERE vr.ret >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(vr.ret) FILTER (WHERE vr.ret <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE vr.ret < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR vr.ret > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN vr USING (sector) GROUP BY q.sector, q.n, q.q1, q.median, q.q3
"""

DENSITY_SQL = f"""WITH {RETURN_CTES},
p AS (SELECT vr.ret AS x, log10(b.volume) AS y FROM vr JOIN bars b USING (instrument_id, trade_date)
      WHERE b.volume > 0),
r AS (SELECT min(x) AS xlo, (max(x) - min(x)) / 20 AS xw, min(y) AS ylo,
             (max(y) - min(y)) / 20 AS yw FROM p)
SELECT CASE WHEN r.xw > 0 THEN least(CAST(floor((p.x - r.xlo) / r.xw) AS INTEGER) + 1, 20)
            ELSE 1 END AS x_bin,
       CASE WHEN r.yw > 0 THEN least(CAST(floor((p.y - r.ylo) / r.yw) AS INTEGER) + 1, 20)
            ELSE 1 END AS y_bin,
       count(*) AS count
FROM p, r GROUP BY 1, 2
"""

MARKET_CTES = f"""{RETURN_CTES},
m AS (SELECT vr.trade_date, vr.ret AS market_ret FROM vr JOIN instruments i USING (instrument_id)
      WHERE i.symbol = 'QXA'),
pairs AS (SELECT vr.instrument_id, vr.ret, m.market_ret FROM vr JOIN m USING (trade_date)
          WHERE vr.instrument_id NOT IN (SELECT instrument_id FROM instruments
                                         WHERE symbol = 'QXA'))
"""

MARKET_CORRELATION_SQL = f"""WITH {MARKET_CTES}
SELECT instrument_id, count(*) AS n,
       CASE WHEN count(*) >= 20 THEN covar_samp(ret, market_ret)
            / nullif(stddev_samp(ret) * stddev_samp(market_ret), 0) END AS corr
FROM pairs GROUP BY 1
"""

MARKET_REGRESSION_SQL = f"""WITH {MARKET_CTES},
g AS (SELECT instrument_id, count(*) AS n, regr_sxx(ret, market_ret) AS sxx,
             regr_sxy(ret, market_ret) AS sxy, regr_syy(ret, market_ret) AS syy,
             regr_avgx(ret, market_ret) AS mx, regr_avgy(ret, market_ret) AS my
      FROM pairs GROUP BY 1),
f AS (SELECT *, n >= 20 AND sxx > 0 AS ok, sxy / nullif(sxx, 0) AS beta FROM g),
e AS (SELECT *, syy - beta * sxy AS sse FROM f)
SELECT instrument_id, n,
       CASE WHEN ok THEN my - beta * mx END AS alpha,
       CASE WHEN ok THEN beta END AS beta,
       CASE WHEN ok THEN sqrt(greatest(sse, 0) / (n - 2) / sxx) END AS beta_se,
       CASE WHEN ok THEN beta / nullif(sqrt(greatest(sse, 0) / (n - 2) / sxx), 0) END AS beta_t,
       CASE WHEN ok THEN 1 - sse / nullif(syy, 0) END AS r_squared
FROM e
"""

WELCH_SQL = f"""WITH {RETURN_CTES},
g AS (SELECT exchange,
             count(*) FILTER (WHERE isodow(trade_date) = 1) AS n_a,
             count(*) FILTER (WHERE isodow(trade_date) = 5) AS n_b,
             avg(ret) FILTER (WHERE isodow(trade_date) = 1) AS mean_a,
             avg(ret) FILTER (WHERE isodow(trade_date) = 5) AS mean_b,
             var_samp(ret) FILTER (WHERE isodow(trade_date) = 1) AS var_a,
             var_samp(ret) FILTER (WHERE isodow(trade_date) = 5) AS var_b
      FROM vr GROUP BY 1),
s AS (SELECT *, var_a / n_a AS sa, var_b / n_b AS sb,
             n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0) AS ok FROM g)
SELECT exchange, n_a, n_b, mean_a, mean_b,
       CASE WHEN ok THEN (mean_a - mean_b) / sqrt(sa + sb) END AS t,
       CASE WHEN ok THEN (sa + sb) * (sa + sb) / (sa * sa / (n_a - 1) + sb * sb / (n_b - 1))
       END AS df
FROM s
"""

MOVERS_SQL = f"""WITH {RETURN_CTES}
SELECT exchange, trade_date, instrument_id, ret,
       CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
       coalesce((rank() OVER w - 1) / nullif(count(*) OVER (PARTITION BY exchange, trade_date) - 1,
                0), 0) AS pct_rank
FROM vr WINDOW w AS (PARTITION BY exchange, trade_date ORDER BY ret DESC)
"""

BREADTH_SQL = f"""WITH {RETURN_CTES}
SELECT exchange, trade_date, count(*) FILTER (WHERE ret > 0) AS advancers,
       count(*) FILTER (WHERE ret < 0) AS decliners, count(*) FILTER (WHERE ret = 0) AS unchanged,
       count(*) FILTER (WHERE ret > 0) / nullif(count(*) FILTER (WHERE ret < 0), 0) AS ad_ratio
FROM vr GROUP BY 1, 2
"""
