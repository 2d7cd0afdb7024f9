"""Price versions, backtests, sector indexes, regressions and distributions
against DuckDB, NumPy and cases made up by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, data_root, duckdb_result
from tidemark.operators import statistics
from tidemark.operators.indicators import ema_values, macd_values, rsi_values
from tidemark.plans import research as R
from tidemark.plans.prices import clean_daily_bars
from tidemark.sources.tables import MarketTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (R.price_revision_history, R.PRICE_VERSIONS_SQL, ["instrument_id", "trade_date", "version"]),
    (R.backtest_forecast_signals, R.BACKTEST_SQL, ["model_name", "model_version", "as_of_date"]),
], ids=["price_versions", "backtest"])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key)


def test_versions_give_the_bars_known_at_any_time(spark):
    t = MarketTables(spark, data_root("odd"))
    versions = R.price_versions(t.daily_prices, t.instruments, t.exchange_calendar).cache()
    columns = ["instrument_id", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]
    for share in (0.2, 0.6, 0.9, 1.0):
        moment = t.daily_prices.agg(F.percentile_approx("loaded_at", share)).first()[0]
        known = clean_daily_bars(t.daily_prices.where(F.col("loaded_at") <= moment), t.instruments, t.exchange_calendar)
        found = R.prices_as_of(versions, moment).select(columns)
        assert found.count() > 0
        assert found.exceptAll(known.select(columns)).isEmpty() and known.select(columns).exceptAll(found).isEmpty()


def test_backtest_compounds_over_days_without_positions(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("m", "1", day(1), 1, 0.1), ("m", "1", day(1), 0, -0.3), ("m", "1", day(2), 0, 0.5),
            ("m", "1", day(3), 1, -0.2), ("m", "1", day(3), 1, 0.0), ("m", "2", day(3), 1, -0.5)]
    got = R.backtest(spark.createDataFrame(
        rows, "model_name string, model_version string, as_of_date date, predicted_up int, next_ret double")).collect()
    found = [[r[k] for k in ("forecasts", "positions", "strategy_return", "market_return", "equity", "market_equity", "drawdown")]
             for r in sorted(got, key=lambda r: r[:3])]
    assert np.allclose(found, [[2, 1, 0.1, -0.1, 1.1, 0.9, 0], [1, 0, 0, 0.5, 1.1, 1.35, 0],
                               [2, 2, -0.1, -0.1, 0.99, 1.215, -0.1], [1, 1, -0.5, -0.5, 0.5, 0.5, -0.5]])


def test_group_index_has_the_indicators_of_a_series(spark):
    rng, first = np.random.default_rng(1), dt.date(2024, 1, 1)
    returns = rng.normal(0, 0.02, (60, 3))
    returns[:20, 2] = np.nan  # joins later
    rows = [(g, first + dt.timedelta(days=i), None if np.isnan(r) else float(r)) for g in ("a", "b")
            for i, day in enumerate(returns) for r in day if g == "a" or i < 25]
    table = spark.createDataFrame(rows, "sector string, trade_date date, ret double")
    got = R.group_index(table, "sector").toPandas().sort_values(["sector", "trade_date"])
    own = got[got["sector"] == "a"]
    means = np.nanmean(returns, axis=1)
    level = 100 * np.cumprod(1 + means)
    line, signal, _ = macd_values(level, 12, 26, 9)
    assert own["members"].tolist() == [2] * 20 + [3] * 40
    for name, values in {"index_return": means, "index_level": level, "ema_20": ema_values(level, 20),
                         "rsi_14": rsi_values(level, 14), "macd": line, "macd_signal": signal}.items():
        assert np.allclose(own[name].astype(float), values, equal_nan=True), name
    assert own["sma_20"].isna().sum() == 19 and own["sma_20"].iloc[-1] == pytest.approx(level[-20:].mean())
    assert own["bb_upper"].iloc[-1] == pytest.approx(level[-20:].mean() + 2 * level[-20:].std())
    # Later days change nothing before them.
    assert np.allclose(own.iloc[:25, 2:].astype(float), got[got["sector"] == "b"].iloc[:, 2:].astype(float), equal_nan=True)


def test_regression_equals_numpy_and_sees_dependence(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 2)) + 5
    y = 1 + x @ [2.0, 0.0] + rng.normal(size=200) * 0.5
    rows = [(float(a), float(b), float(a + b), 3.0, float(t)) for (a, b), t in zip(x, y)] + [(None, 1.0, 1.0, 3.0, 1.0)]
    table = spark.createDataFrame(rows, "a double, b double, total double, same double, y double")
    got = {r["term"]: r for r in statistics.ols_regression(table, ["a", "b"], "y").collect()}
    full = np.column_stack([np.ones(200), x])
    beta, (sse,), _, _ = np.linalg.lstsq(full, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(full.T @ full)) * sse / 197)
    for term, b, e in zip(("intercept", "a", "b"), beta, errors):
        assert np.allclose([got[term]["coefficient"], got[term]["std_error"], got[term]["t"]], [b, e, b / e])
    assert got["a"]["p_value"] < 1e-6 and got["b"]["p_value"] > 1e-4 and got["a"]["n"] == 200
    assert got["a"]["rmse"] == pytest.approx(np.sqrt(sse / 200)) and got["b"]["r_squared"] == pytest.approx(1 - sse / 200 / y.var())
    for features, target, n in ((["a", "b", "total"], "y", 200), (["a", "same"], "y", 200), (["a"], "same", 200)):
        found = statistics.ols_regression(table, features, target).collect()
        assert len(found) == len(features) + 1 and all(r["coefficient"] is None and r["p_value"] is None and r["n"] == n for r in found)
    assert statistics.ols_regression(table.limit(3), ["a", "b"], "y").first()["coefficient"] is None


def test_distributions(spark):
    rng = np.random.default_rng(3)
    x = np.append(rng.normal(size=500), [9.0, -8.0])
    rows = [(float(v), 1.0, None) for v in x] + [(None, None, None)]
    got = {r["feature"]: r for r in R.distributions(spark.createDataFrame(rows, "x double, same double, none double"),
                                                    ["x", "same", "none"]).collect()}
    r, (q1, q2, q3) = got["x"], np.quantile(x, [0.25, 0.5, 0.75])
    inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
    assert (r["n"], r["missing"], r["outliers"]) == (502, 1, 502 - len(inside))
    assert np.allclose([r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["min"], r["max"]],
                       [q1, q2, q3, inside.min(), inside.max(), -8, 9])
    assert r["bin_counts"] == np.histogram(x, 50)[0].tolist()
    assert got["same"]["bin_counts"] == [502] and got["same"]["outliers"] == 0
    assert (got["none"]["n"], got["none"]["missing"], got["none"]["outliers"], got["none"]["bin_counts"]) == (0, 503, 0, None)
