"""Trade-feed jobs against their DuckDB statements, and the accuracy bounds
of the sketch-based jobs against exact answers."""

import pytest

from tidemark.plans import trades as TR
from tests.oracle import assert_same, data_root, duckdb_result

CASES = [
    (TR.apply_trade_corrections, TR.CORRECTED_TRADES_SQL, ["trade_id"]),
    (TR.enrich_trades, TR.ENRICHED_TRADES_SQL, ["trade_id"]),
    (TR.orphan_corrections, TR.ORPHAN_CORRECTIONS_SQL, ["correction_id"]),
    (TR.select_session_trades, TR.SESSION_TRADES_SQL, ["trade_id"]),
    (TR.daily_bars_from_trades, TR.DAILY_TRADE_BARS_SQL, ["instrument_id", "session_date"]),
    (TR.intraday_bars, TR.FIVE_MINUTE_BARS_SQL, ["instrument_id", "bar_start"]),
    (TR.reconcile_vendor_close, TR.RECONCILE_CLOSES_SQL, ["instrument_id", "trade_date"]),
    (TR.vendor_trade_day_difference, TR.DAY_DIFFERENCE_SQL, ["instrument_id", "trade_date"]),
    (TR.intraday_volume_profile, TR.VOLUME_PROFILE_SQL, ["exchange", "slot"]),
    (TR.vwap_execution_slippage, TR.SLIPPAGE_SQL, ["trade_id"]),
    (TR.usd_turnover, TR.DAILY_TURNOVER_SQL, ["instrument_id", "exec_date"]),
    (TR.sector_daily_turnover, TR.SECTOR_TURNOVER_SQL, ["sector", "exec_date"]),
    (TR.turnover_breakdown, TR.TURNOVER_BY_DIMENSION_SQL, ["dimension", "category"]),
    (TR.condition_value_counts, TR.CONDITION_COUNTS_SQL, ["condition"]),
    (TR.venue_share, TR.VENUE_SHARES_SQL, ["exec_date", "venue"]),
    (TR.late_trade_report, TR.LATENESS_SQL, ["exec_date", "lateness"]),
    (TR.hourly_trade_counts, TR.HOURLY_COUNTS_SQL, ["instrument_id", "hour_start"]),
    (TR.top_traded_instruments, TR.TOP_TURNOVER_SQL, ["exec_date", "position"]),
    (TR.price_spike_outliers, TR.SPIKE_OUTLIERS_SQL, ["trade_id"]),
    (TR.heavy_hitter_symbols, TR.MOST_TRADED_SQL, ["symbol"]),
    (TR.fx_rate_staleness, TR.FX_STALENESS_SQL, ["currency", "day"]),
    (TR.correction_rates, TR.CORRECTION_RATES_SQL, ["instrument_id", "exec_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_instrument_estimate_within_five_percent(spark, scale):
    root = data_root(scale)
    got = {(r.venue, r.exec_date): r.instruments
           for r in TR.approx_distinct_instruments_by_venue(spark, root).collect()}
    exact = duckdb_result(root, TR.DISTINCT_INSTRUMENTS_SQL)
    assert len(got) == len(exact)
    for venue, day, n in exact.itertuples(index=False):
        est = got[(venue, day.date())]
        assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_size_quantiles_rank_error(spark, scale):
    root = data_root(scale)
    sizes = duckdb_result(root, f"""WITH {TR.TRADE_CTES}
        SELECT instrument_id, list(quantity) AS q FROM valid GROUP BY 1""")
    by_inst = {r.instrument_id: sorted(r.q) for r in sizes.itertuples()}
    rows = TR.approx_trade_size_quantiles(spark, root).collect()
    assert len(rows) == len(by_inst)
    for r in rows:
        values = by_inst[r.instrument_id]
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            le = sum(1 for x in values if x <= v)
            lt = sum(1 for x in values if x < v)
            assert le >= p * n - 0.01 * n and lt <= p * n + 0.01 * n


def test_results_do_not_depend_on_session_time_zone(spark):
    from pyspark.sql import functions as F
    root = data_root("sf0.01")

    def rows(job):
        df = job(spark, root)
        cols = [F.unix_micros(c.name).alias(c.name) if c.dataType.simpleString() == "timestamp"
                else F.col(c.name) for c in df.schema.fields]
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)

    jobs = [TR.intraday_bars, TR.usd_turnover, TR.late_trade_report, TR.select_session_trades,
            TR.hourly_trade_counts]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [rows(j) for j in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = [rows(j) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == other
