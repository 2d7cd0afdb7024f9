"""Daily price jobs against their DuckDB statements, on a regular scale and
on the small tables with NULLs, repeated rows and repeated keys."""

import pytest

from tidemark.plans import prices as P
from tests.oracle import assert_same, data_root, duckdb_result

CASES = [
    (P.load_daily_prices, P.CLEAN_DAILY_BARS_SQL, ["instrument_id", "trade_date"]),
    (P.quarantine_daily_prices, P.QUARANTINED_DELIVERIES_SQL, ["symbol", "trade_date"]),
    (P.normalize_symbols, P.SYMBOL_MAP_SQL, ["raw_symbol"]),
    (P.drop_incomplete_bars, P.COMPLETE_BARS_SQL, ["instrument_id", "trade_date"]),
    (P.fill_missing_volume, P.FILLED_VOLUME_SQL, ["instrument_id", "trade_date"]),
    (P.price_bands, P.PRICE_BANDS_SQL, ["instrument_id", "trade_date"]),
    (P.current_corporate_actions, P.CURRENT_ACTIONS_SQL,
     ["instrument_id", "action_type", "ex_date"]),
    (P.adjusted_close_series, P.ADJUSTED_CLOSES_SQL, ["instrument_id", "trade_date"]),
    (P.daily_returns, P.SIMPLE_RETURNS_SQL, ["instrument_id", "trade_date"]),
    (P.gap_filled_closes, P.GAP_FILLED_SQL, ["instrument_id", "trade_date"]),
    (P.missing_bar_report, P.MISSING_BARS_SQL, ["instrument_id", "trade_date"]),
    (P.dividend_yield_trailing, P.DIVIDEND_YIELD_SQL, ["instrument_id"]),
    (P.calendar_features_bars, P.CALENDAR_FEATURES_SQL, ["instrument_id", "trade_date"]),
    (P.log_price_features, P.PRICE_TRANSFORMS_SQL, ["instrument_id", "trade_date"]),
    (P.melt_bars, P.MELTED_BARS_SQL, ["instrument_id", "trade_date", "field"]),
    (P.pivot_hot_closes, P.HOT_CLOSES_SQL, ["trade_date"]),
    (P.vendor_rejection_rates, P.VENDOR_REJECTIONS_SQL, ["vendor", "month", "reason"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key, rtol=1e-9)


def test_current_and_quarantine_cover_each_delivery_once(spark):
    root = data_root("odd")
    clean = P.load_daily_prices(spark, root).count()
    rejected = P.quarantine_daily_prices(spark, root).count()
    current = duckdb_result(root, """
        SELECT count(*) AS n FROM (SELECT DISTINCT upper(trim(symbol)), trade_date
                                   FROM daily_prices)""")["n"][0]
    assert clean + rejected == current


def test_price_band_edges(spark):
    df = spark.createDataFrame(
        [(v,) for v in (0.0, 0.99, 1.0, 9.99, 1000.0, 100000.0, 100000.01, -0.5)],
        "close double")
    band, label = P.price_band(df["close"])
    got = [(r[0], r[1]) for r in df.select(band, label).collect()]
    assert got == [(0, "[0,1)"), (0, "[0,1)"), (1, "[1,5)"), (2, "[5,10)"),
                   (7, "[1000,100000]"), (7, "[1000,100000]"), (None, None),
                   (None, None)]
