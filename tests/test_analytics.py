"""Return statistics against DuckDB statements; correlations, ranks and
p-values against pandas and known quantiles."""

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.ranking import average_ranks, exact_quantiles
from tidemark.plans import analytics as AN
from tests.oracle import assert_same, data_root, duckdb_result

CASES = [
    (AN.describe_returns, AN.SUMMARY_SQL, ["instrument_id"]),
    (AN.return_histogram, AN.HISTOGRAM_SQL, ["exchange", "bin"]),
    (AN.return_box_statistics, AN.BOX_SQL, ["sector"]),
    (AN.volume_return_density, AN.DENSITY_SQL, ["x_bin", "y_bin"]),
    (AN.correlation_to_market, AN.MARKET_CORRELATION_SQL, ["instrument_id"]),
    (AN.rank_daily_movers, AN.MOVERS_SQL, ["trade_date", "instrument_id"]),
    (AN.market_breadth, AN.BREADTH_SQL, ["exchange", "trade_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key, rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_beta_matches_sql(spark, scale):
    root = data_root(scale)
    got = AN.market_beta(spark, root)
    assert_same(got.drop("beta_p"), duckdb_result(root, AN.MARKET_REGRESSION_SQL),
                ["instrument_id"], rtol=1e-6, atol=1e-9)
    for r in got.where("beta_p IS NOT NULL").collect():
        assert 0.0 <= r.beta_p <= 1.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekday_t_test_matches_sql(spark, scale):
    root = data_root(scale)
    got = AN.weekday_return_t_test(spark, root)
    assert_same(got.drop("p_value"), duckdb_result(root, AN.WELCH_SQL), ["exchange"],
                rtol=1e-6, atol=1e-12)


def test_feature_correlations_against_pandas(spark):
    root = data_root("sf0.01")
    got = AN.feature_correlation_matrix(spark, root).toPandas()
    assert len(got) == 16
    from tidemark.plans.features import FeatureData, volume_average
    d = FeatureData(spark, root)
    vol = volume_average(d.prices.bars()).selectExpr(
        "instrument_id", "trade_date", "rel_volume AS volume_rel")
    pdf = d.features().join(vol, ["instrument_id", "trade_date"], "left").toPandas()
    cols = AN.FEATURE_CORRELATION_COLUMNS
    for r in got.itertuples():
        both = pdf[[r.x, r.y]].dropna() if r.x != r.y else pdf[[r.x]].dropna()
        xs = both[r.x].astype(float)
        ys = both[r.y].astype(float) if r.x != r.y else xs
        assert r.n == len(both)
        assert r.pearson == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-6)
        sp = pd.Series(xs.rank().to_numpy()).corr(pd.Series(ys.rank().to_numpy()))
        assert r.spearman == pytest.approx(sp, rel=1e-6)
    diag = got[got.x == got.y]
    assert np.allclose(diag.pearson, 1.0) and set(diag.x) == set(cols)


def test_average_ranks_and_quantiles_brute_force(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=3000), 2)          # rounding makes ties
    groups = rng.integers(0, 3, size=3000)
    rows = [(int(g), float(v)) for g, v in zip(groups, vals)] + [(0, None), (1, float("nan"))]
    df = spark.createDataFrame(rows, "g int, v double")
    ranked = average_ranks(df, ["g"], "v").toPandas().dropna()
    ranked = ranked[~ranked.v.isna()]
    for g, part in ranked.groupby("g"):
        expect = part.v.rank(method="average")
        assert np.allclose(part["rank"].to_numpy(), expect.to_numpy())
    q = exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0]).toPandas()
    for r in q.itertuples():
        x = vals[groups == r.g]
        got = [r.q0, r.q1, r.q2, r.q3, r.q4]
        assert np.allclose(got, np.quantile(x, [0.0, 0.25, 0.5, 0.9, 1.0]))
        assert r.n == len(x)


def test_t_p_value_known_quantile(spark):
    from pyspark.sql import functions as F
    from tidemark.functions.distributions import student_t_two_sided_p
    r = spark.range(1).select(student_t_two_sided_p(F.lit(2.228), F.lit(10.0)).alias("p")).first()
    assert r.p == pytest.approx(0.05, abs=1e-4)


def test_ranks_without_exchange_reuse(spark):
    rng = np.random.default_rng(9)
    vals = np.round(rng.normal(size=2000), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = average_ranks(df, [], "v").toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert np.allclose(got["rank"].to_numpy(), got.v.rank(method="average").to_numpy())
