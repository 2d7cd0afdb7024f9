"""Long series cut into many parts against one sequential pass, and delay
percentiles against exact ranks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import data_root
from tidemark.operators.indicators import ema_values
from tidemark.operators.long_series import PART, cut_series, previous_value, smooth
from tidemark.plans import feed
from tidemark.plans.trades import apply_trade_corrections, distinct_trades
from tidemark.sources.tables import MarketTables


def test_a_series_in_many_parts_equals_one_pass(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=3000).cumsum()
    x[[0, 1, 700, 2999]] = np.nan
    rows = [("long", i, None if np.isnan(v) else float(v)) for i, v in enumerate(x)] + [("one", 1, 5.0), ("none", 1, None)]
    parts = cut_series(spark.createDataFrame(rows, "k string, i int, x double").repartition(5), ["k"], ["i"], 12)
    assert parts.where("k = 'long'").select(PART).distinct().count() > 8
    got = smooth(previous_value(parts, ["k"], ["i"], "x", "before"), ["k"], ["i"], {"e": ("x", 50), "fast": ("x", 3)}).toPandas()
    own = got[got["k"] == "long"].sort_values("i")
    assert np.allclose(own["before"].astype(float), np.append(np.nan, x[:-1]), equal_nan=True)
    for name, n in (("e", 50), ("fast", 3)):
        known = ~np.isnan(x)
        expected = pd.Series(np.full(3000, np.nan))
        expected[known] = ema_values(x[known], n)
        assert np.allclose(own[name].astype(float), expected.ffill(), rtol=1e-12, equal_nan=True)
    short = got.set_index("k")["e"]
    assert short["one"] == 5.0 and pd.isna(short["none"])


def test_price_trend_follows_every_trade(spark):
    root = data_root("sf0.001")
    got = feed.trade_price_trend(spark, root).toPandas().sort_values(["instrument_id", "exec_ts", "trade_id"])
    trades = apply_trade_corrections(spark, root).where("price > 0").toPandas().sort_values(["instrument_id", "exec_ts", "trade_id"])
    assert got["trade_id"].tolist() == trades["trade_id"].tolist()
    for _, own in got.groupby("instrument_id"):
        price = own["price"].to_numpy()
        assert np.allclose(own["trend"], ema_values(price, 1000), rtol=1e-12)
        moves = np.log(price[1:] / price[:-1]) ** 2
        assert np.isnan(own["volatility"].iloc[0]) and np.allclose(own["volatility"].iloc[1:], np.sqrt(ema_values(moves, 1000)), rtol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_percentiles_are_within_one_percent(spark, scale):
    root = data_root(scale)
    delays = (distinct_trades(MarketTables(spark, root).trades).select(
        "venue", F.to_date("exec_ts").alias("day"), (F.unix_micros("received_ts") - F.unix_micros("exec_ts")).alias("delay"))).toPandas()
    day = pd.to_datetime(delays["day"])
    starts = {"day": day, "week": day - pd.to_timedelta(day.dt.weekday, unit="D"), "month": day.dt.to_period("M").dt.start_time}
    groups = {(period, *key): own.to_numpy() for period, start in starts.items()
              for key, own in delays.groupby(["venue", start])["delay"]}
    found = feed.feed_delay_percentiles(spark, root).collect()
    assert len(found) == len(groups)
    for r in found:
        own = groups[r["period"], r["venue"], pd.Timestamp(r["period_start"])]
        assert r["n"] == len(own)
        for p in (50, 95, 99):
            value = r[f"p{p}"]
            assert value in own and (own <= value).mean() >= p / 100 - 0.01 and (own < value).mean() <= p / 100 + 0.01
