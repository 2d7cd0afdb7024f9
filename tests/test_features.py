"""Indicator and series jobs against DuckDB statements (recursive CTEs for
the recursive indicators) and the hand-computed series."""

import datetime as dt

import pytest

from tidemark.operators.indicators import recursive_indicators
from tidemark.plans import features as FE
from tests.oracle import assert_same, data_root, duckdb_result

KEY = ["instrument_id", "trade_date"]
CASES = [
    (FE.sma_close, FE.SMA_SQL, KEY),
    (FE.bollinger_close, FE.BOLLINGER_SQL, KEY),
    (FE.ema_close, FE.EMA_SQL, KEY),
    (FE.rsi_close, FE.RSI_SQL, KEY),
    (FE.macd_close, FE.MACD_SQL, KEY),
    (FE.atr_bars, FE.ATR_SQL, KEY),
    (FE.rolling_volatility, FE.VOLATILITY_SQL, KEY),
    (FE.max_drawdown, FE.DRAWDOWN_SQL, ["instrument_id"]),
    (FE.rolling_volume_average, FE.VOLUME_AVERAGE_SQL, KEY),
    (FE.volume_seasonality, FE.SEASONALITY_SQL, KEY),
    (FE.ar_forecast_returns, FE.AR_FORECAST_SQL, ["instrument_id", "step"]),
    (FE.return_autocorrelation, FE.AUTOCORRELATION_SQL, ["instrument_id", "lag"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key, rtol=1e-7, atol=1e-9)


def _series(spark, closes, highs=None, lows=None):
    start = dt.date(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), float(c),
             None if highs is None else highs[i], None if lows is None else lows[i])
            for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "instrument_id long, trade_date date, close double, high double, low double")


def test_golden_ema_and_rsi(spark):
    bars = _series(spark, [10, 11, 12, 11, 13, 14])
    out = recursive_indicators(bars, ema_n=3, rsi_n=3).orderBy("trade_date").collect()
    assert [r.ema for r in out] == pytest.approx([10, 10.5, 11.25, 11.125, 12.0625, 13.03125])
    rsi = [r.rsi for r in out]
    assert rsi[:3] == [None, None, None]
    assert rsi[3:] == pytest.approx([66.666667, 83.333333, 87.878788], rel=1e-6)


def test_flat_series_has_null_rsi_and_equal_bands(spark):
    bars = _series(spark, [5.0] * 30)
    out = recursive_indicators(bars).collect()
    assert all(r.rsi is None for r in out)
    bands = FE.bollinger_series(bars).where("middle IS NOT NULL").collect()
    assert bands and all(r.upper == r.middle == r.lower for r in bands)


def test_short_series(spark):
    bars = _series(spark, [1, 2, 3], highs=[1.5, 2.5, 3.5], lows=[0.5, 1.5, 2.5])
    out = recursive_indicators(bars).collect()
    assert all(r.ema is not None and r.rsi is None and r.atr is None for r in out)
    assert FE.sma_series(bars).where("sma IS NOT NULL").count() == 0


def test_appending_bars_keeps_earlier_values(spark):
    closes = [10 + (i * 7 % 5) - (i % 3) for i in range(60)]
    full = {r.trade_date: r for r in recursive_indicators(_series(spark, closes)).collect()}
    part = recursive_indicators(_series(spark, closes[:40])).collect()
    for r in part:
        assert r.ema == pytest.approx(full[r.trade_date].ema)
        assert (r.rsi is None) == (full[r.trade_date].rsi is None)
        if r.rsi is not None:
            assert 0 <= r.rsi <= 100 and r.rsi == pytest.approx(full[r.trade_date].rsi)
