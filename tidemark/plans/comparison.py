"""Instruments against the market and each other: abnormal returns around
corporate actions, and the instruments that move most alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.analytics import RETURN_CTES, market_pairs
from tidemark.plans.prices import PriceData, price_transforms
from tidemark.session import stage

_EVENT = ["instrument_id", "action_type", "ex_date"]
#: Series that are compared together.  Each series is sent once to every block,
#: so larger blocks move less; this many need some 100 MB in a task.
_BLOCK_SERIES = 1024


def abnormal_returns(pairs: DataFrame, actions: DataFrame, reach: int = 10, history: int = 120,
                     min_history: int = 60) -> DataFrame:
    """Mean return around events beyond what the market explains.

    ``pairs`` hold an instrument's and the market's return per day.  Offset 0 is
    an instrument's first pair on or after the event's ``ex_date``.  The market's
    part is fitted on the ``history`` pairs before the ``reach``; events with
    fewer than ``min_history`` of them, or a constant market there, are left out.
    One row per ``action_type`` and offset within the reach."""
    order = Window.partitionBy("instrument_id").orderBy("trade_date")
    numbered = stage(pairs.select("instrument_id", "trade_date", "ret", "market_ret", F.row_number().over(order).alias("n")))
    first = (actions.select(*_EVENT).join(numbered, "instrument_id").where("trade_date >= ex_date")
             .groupBy(*_EVENT).agg(F.min("n").alias("first")))
    near = stage(first.join(numbered, "instrument_id").withColumn("offset", F.col("n") - F.col("first"))
                 .where(F.col("offset").between(-reach - history, reach)))
    before = near.where(F.col("offset") < -reach).groupBy(*_EVENT).agg(
        F.count(F.lit(1)).alias("days"), F.min("market_ret").alias("low"), F.max("market_ret").alias("high"),
        F.regr_slope("ret", "market_ret").alias("beta"), F.avg("ret").alias("mean"), F.avg("market_ret").alias("market_mean"))
    fitted = before.where((F.col("days") >= min_history) & (F.col("low") < F.col("high")))
    abnormal = F.col("ret") - F.col("mean") - F.col("beta") * (F.col("market_ret") - F.col("market_mean"))
    so_far = Window.partitionBy("action_type").orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (near.where(F.col("offset") >= -reach).join(fitted, _EVENT).groupBy("action_type", "offset")
            .agg(F.count(F.lit(1)).alias("events"), F.avg(abnormal).alias("mean_abnormal"), F.stddev_samp(abnormal).alias("s"))
            .select("action_type", "offset", "events", "mean_abnormal", F.sum("mean_abnormal").over(so_far).alias("cumulative"),
                    F.try_divide("mean_abnormal", F.col("s") / F.sqrt("events")).alias("t_value")))


def pair_correlations(one: np.ndarray, two: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each row of ``one`` with each of ``two``.

    Missing values are NaN, and so are correlations over fewer days or with a
    series that is constant on them."""
    has, other = ~np.isnan(one), ~np.isnan(two)
    x, y, m, k = np.where(has, one, 0), np.where(other, two, 0), has.astype(float), other.astype(float)
    days = m @ k.T
    n = np.maximum(days, 1)
    sum_x, sum_y, xx, yy = x @ k.T, m @ y.T, (x * x) @ k.T, m @ (y * y).T
    var_x, var_y = xx - sum_x ** 2 / n, yy - sum_y ** 2 / n
    # Rounding hides whether a tiny variance is none.
    constant = np.zeros(days.shape, dtype=bool)
    for i, j in zip(*np.nonzero((days >= min_days) & ((var_x <= 1e-9 * xx) | (var_y <= 1e-9 * yy)))):
        both = has[i] & other[j]
        constant[i, j] = np.ptp(one[i, both]) == 0 or np.ptp(two[j, both]) == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    return days.astype(np.int64), np.where((days >= min_days) & ~constant, np.clip(found, -1, 1), np.nan)


def most_alike(returns: DataFrame, value: str, k: int = 5, min_days: int = 60) -> DataFrame:
    """The ``k`` instruments whose ``value`` correlates most with each one's.

    Every pair is compared on the days that both have.  Series go to tasks in
    pairs of blocks, and a task returns each series' best partners only."""
    series = stage(returns.where(F.col(value).isNotNull()).groupBy("instrument_id").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), F.col(value).alias("value")))).alias("s"))
        .select("instrument_id", F.col("s.day").alias("days"), F.col("s.value").alias("vals")))
    blocks = 1 + series.count() // _BLOCK_SERIES
    block = F.pmod(F.xxhash64("instrument_id"), F.lit(blocks)).cast("int")
    placed = (series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def best(ids: np.ndarray, peers: np.ndarray, days: np.ndarray, corr: np.ndarray) -> Iterator[pd.DataFrame]:
        for i, own in enumerate(ids):
            counted = np.flatnonzero(~np.isnan(corr[i]))
            top = counted[np.lexsort((peers[counted], -corr[i, counted]))][:k]
            yield pd.DataFrame({"instrument_id": own, "peer_id": peers[top], "days": days[i, top], "corr": corr[i, top]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("instrument_id")
        calendar = np.unique(np.concatenate(group["days"].to_list()))
        table = np.full((len(group), len(calendar)), np.nan)
        for row, days, vals in zip(table, group["days"], group["vals"]):
            row[np.searchsorted(calendar, days)] = vals
        ids, low = group["instrument_id"].to_numpy(), (group["block"] == group["low"]).to_numpy()
        if group["low"].iloc[0] == group["high"].iloc[0]:
            days, corr = pair_correlations(table, table, min_days)
            corr = np.triu(corr, 1)
            corr += corr.T
            np.fill_diagonal(corr, np.nan)
            found = list(best(ids, ids, days, corr))
        else:
            days, corr = pair_correlations(table[low], table[~low], min_days)
            found = [*best(ids[low], ids[~low], days, corr), *best(ids[~low], ids[low], days.T, corr.T)]
        return pd.concat(found) if found else pd.DataFrame(columns=["instrument_id", "peer_id", "days", "corr"])

    found = placed.groupBy("low", "high").applyInPandas(compare, "instrument_id long, peer_id long, days long, corr double")
    order = Window.partitionBy("instrument_id").orderBy(F.desc("corr"), "peer_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("instrument_id", "rank", "peer_id", "days", "corr"))


# ---------------------------------------------------------------- jobs


def corporate_action_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal returns from ten days before to ten days after splits and dividends."""
    p = PriceData(spark, root)
    return abnormal_returns(market_pairs(p.valid_returns(), p.instruments), p.actions())


def closest_peers(spark: SparkSession, root: str) -> DataFrame:
    """The five instruments whose daily returns move most like each one's.
    Returns are clipped, so that single wrong prices don't decide."""
    p = PriceData(spark, root)
    return most_alike(price_transforms(p.returns(), p.bars()), "clipped_ret")


# --------------------------------------------------- DuckDB statements

EVENT_STUDY_SQL = f"""WITH {RETURN_CTES},
market AS (SELECT trade_date, ret AS market_ret FROM vr JOIN instruments USING (instrument_id) WHERE symbol = 'QXA'),
pairs AS (SELECT vr.instrument_id, trade_date, ret, market_ret,
                 row_number() OVER (PARTITION BY vr.instrument_id ORDER BY trade_date) AS n
          FROM vr JOIN market USING (trade_date) JOIN instruments i ON i.instrument_id = vr.instrument_id
          WHERE i.symbol <> 'QXA'),
starts AS (SELECT a.instrument_id, a.action_type, a.ex_date, min(n) AS first
           FROM actions a JOIN pairs p ON p.instrument_id = a.instrument_id AND p.trade_date >= a.ex_date GROUP BY ALL),
near AS (SELECT s.*, p.ret, p.market_ret, p.n - s.first AS k FROM starts s JOIN pairs p USING (instrument_id)
         WHERE p.n - s.first BETWEEN -130 AND 10),
fit AS (SELECT instrument_id, action_type, ex_date, regr_slope(ret, market_ret) AS beta,
               regr_intercept(ret, market_ret) AS alpha
        FROM near WHERE k <= -11 GROUP BY ALL HAVING count(*) >= 60 AND min(market_ret) < max(market_ret)),
ab AS (SELECT action_type, k, ret - alpha - beta * market_ret AS e
       FROM near JOIN fit USING (instrument_id, action_type, ex_date) WHERE k >= -10),
g AS (SELECT action_type, CAST(k AS INTEGER) AS "offset", count(*) AS events, avg(e) AS mean_abnormal, stddev_samp(e) AS s
      FROM ab GROUP BY ALL)
SELECT action_type, "offset", events, mean_abnormal,
       sum(mean_abnormal) OVER (PARTITION BY action_type ORDER BY "offset") AS cumulative,
       mean_abnormal / nullif(s / sqrt(events), 0) AS t_value
FROM g
"""

CLOSEST_PEERS_SQL = f"""WITH {RETURN_CTES},
c AS (SELECT instrument_id, trade_date, greatest(-0.1, least(0.1, ret)) AS r FROM vr),
p AS (SELECT a.instrument_id, b.instrument_id AS peer_id, count(*) AS days, corr(a.r, b.r) AS corr
      FROM c a JOIN c b ON a.trade_date = b.trade_date AND a.instrument_id <> b.instrument_id GROUP BY ALL
      HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT instrument_id, CAST(row_number() OVER (PARTITION BY instrument_id ORDER BY corr DESC, peer_id) AS INTEGER) AS rank,
       peer_id, days, corr
FROM p QUALIFY rank <= 5
"""
