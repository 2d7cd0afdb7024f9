"""Generic operators on small hand-made tables with NULLs, ties and empty
groups, checked against values worked out by hand or with pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import frames as FR
from tidemark.operators import statistics as ST
from tidemark.operators import timeseries as TS
from tidemark.operators.dedup import distinct_by


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, "a", 10.0, "x"), (2, "a", None, "y"), (3, "a", 30.0, "y"),
            (4, "b", 5.0, None), (5, "b", None, "z"), (6, None, 7.0, "z"),
            (7, None, None, "z")]
    return spark.createDataFrame(rows, "id long, g string, v double, c string")


def test_fill_missing_by_group(people):
    got = {r.id: r.v for r in FR.fill_missing(people, ["v"], "mean", by=["g"]).collect()}
    assert got[2] == 20.0 and got[5] == 5.0 and got[7] == 7.0 and got[1] == 10.0
    med = {r.id: r.v for r in FR.fill_missing(people, ["v"], "median").collect()}
    assert med[2] == 8.5          # median of 5, 7, 10, 30
    mode = {r.id: r.c for r in FR.fill_missing(people, ["c"], "mode").collect()}
    assert mode[4] == "z"
    const = {r.id: r.v for r in FR.fill_missing(people, ["v"], "constant", 0.0).collect()}
    assert const[2] == 0.0


def test_deduplicate_and_bins(people):
    first = {r.g: r.id for r in FR.deduplicate(people, ["g"], ["id"]).collect()}
    assert first == {"a": 1, "b": 4, None: 6}
    bins = {r.id: r.bin for r in FR.bin_column(people, "v", [0, 10, 30]).collect()}
    assert bins[1] == 1 and bins[3] == 1 and bins[4] == 0 and bins[2] is None


def test_value_counts_pivot_melt(people):
    vc = {r.g: (r["count"], r.share) for r in FR.value_counts(people, ["g"]).collect()}
    assert vc["a"] == (3, 3 / 7) and vc[None][0] == 2
    wide = FR.pivot_table(people.where("g IS NOT NULL"), ["g"], "c", ["x", "y", "z"])
    cells = {r.g: (r.x, r.y, r.z) for r in wide.collect()}
    assert cells == {"a": (1, 2, 0), "b": (0, 0, 1)}
    long = FR.melt_table(people, ["id"], ["v"])
    assert long.count() == 7 and long.where("value IS NULL").count() == 3


def test_rank_rows_matches_pandas(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "x": rng.integers(0, 40, 500).astype(float)})
    df = spark.createDataFrame(pdf)
    for method, pm in (("rank", "min"), ("dense", "dense")):
        for desc in (False, True):
            got = FR.rank_rows(df, "x", ["g"], method, desc).toPandas()
            exp = got.groupby("g")["x"].rank(method=pm, ascending=not desc)
            assert (got["rank"].to_numpy() == exp.to_numpy()).all()
    got = FR.rank_rows(df, "x", [], "percent").toPandas()
    r = got["x"].rank(method="min")
    assert np.allclose(got["rank"], (r - 1) / (len(got) - 1))


def test_series_operators(spark):
    d0 = dt.date(2024, 1, 1)
    rows = [("s", d0 + dt.timedelta(days=i), v) for i, v in enumerate([1.0, None, 3.0, 4.0])]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    ff = [r.v for r in FR.forward_fill(df, ["v"], ["k"], "d").orderBy("d").collect()]
    assert ff == [1.0, 1.0, 3.0, 4.0]
    lc = FR.lag_change(df, "v", ["k"], "d").orderBy("d").collect()
    assert lc[3].v_diff == 1.0 and lc[3].v_pct == pytest.approx(1 / 3)
    ra = [r.v_sum for r in FR.rolling_aggregate(df, "v", ["k"], "d", "sum", 2)
          .orderBy("d").collect()]
    # A frame with a missing value has no sum of two values.
    assert ra == [None, None, None, 7.0]


def test_resample_fills_empty_periods(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("a", t0 + dt.timedelta(minutes=m), float(m)) for m in (0, 1, 7)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    out = TS.resample(df, "ts", 180, {"n": ("count", "v"), "s": ("sum", "v")}, ["k"])
    got = [(r.n, r.s) for r in out.orderBy("period").collect()]
    assert got == [(2, 1.0), (0, None), (1, 7.0)]


def test_seasonal_decompose_recovers_pattern(spark):
    season = [1.0, -2.0, 0.5, 0.5]
    rows = [("s", i, 10 + 0.1 * i + season[i % 4]) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    out = TS.seasonal_decompose(df, "v", 4, ["k"], "t").orderBy("t").toPandas()
    assert np.allclose(out.seasonal[:4], season, atol=1e-9)
    assert np.allclose(out.resid.dropna(), 0, atol=1e-9)


def test_chi_square_and_ols(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 40
    r = ST.chi_square_test(spark.createDataFrame(rows, "a string, b string"), "a", "b").first()
    assert r.chi2 == pytest.approx(0.79365079, rel=1e-6) and r.dof == 1
    assert r.p_value == pytest.approx(0.37299, rel=1e-3)
    rng = np.random.default_rng(0)
    x = rng.normal(size=200)
    y = 2 + 3 * x + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    coef = {r.term: r for r in ST.ols_regression(df, ["x"], "y").collect()}
    slope, intercept = np.polyfit(x, y, 1)
    assert coef["x"].coefficient == pytest.approx(slope)
    assert coef["intercept"].coefficient == pytest.approx(intercept)


def test_describe_and_zscore(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    r = ST.describe_columns(df, ["x"]).first()
    s = pd.Series(vals)
    assert (r["count"], r.missing) == (5, 1)
    assert r.median == 3.0 and r.q1 == 2.0 and r.q3 == 4.0
    m2 = ((s - s.mean()) ** 2).mean()
    assert r.skewness == pytest.approx(((s - s.mean()) ** 3).mean() / m2 ** 1.5)
    assert r.kurtosis == pytest.approx(((s - s.mean()) ** 4).mean() / m2 ** 2 - 3)
    z = ST.zscore_outliers(df.where("x IS NOT NULL"), "x", 1.5).collect()
    assert [row.outlier for row in z] == [False, False, False, False, True]


def test_selection_casting_and_set_operations(spark, people):
    sel = FR.select_where(people, {"key": F.col("id"), "twice": F.col("v") * 2},
                          F.col("g") == "a")
    assert sorted((r.key, r.twice) for r in sel.collect()) == [(1, 20.0), (2, None), (3, 60.0)]
    raw = spark.createDataFrame([("1",), ("x",), (None,)], "s string")
    assert [r.s for r in FR.cast_columns(raw, {"s": "int"}).collect()] == [1, None, None]
    assert FR.drop_missing(people, ["v", "c"]).count() == 3
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    counts = {op: FR.combine_tables(a, b, op).count()
              for op in ("union_all", "union", "intersect", "except")}
    assert counts == {"union_all": 5, "union": 3, "intersect": 1, "except": 1}


def test_joins_aggregates_and_selection(spark, people):
    dims = spark.createDataFrame([("a", "alpha"), (None, "none")], "g string, label string")
    assert FR.join_tables(people, dims, ["g"]).count() == 3   # NULL keys never match
    assert FR.join_tables(people, dims, ["g"], "left_anti").count() == 4
    agg = {r.g: r for r in FR.group_aggregate(
        people, ["g"], {"n": ("count", "v"), "s": ("sum", "v"), "k": ("count_distinct", "c")})
        .collect()}
    assert (agg["a"].n, agg["a"].s, agg["a"].k) == (2, 40.0, 2)
    assert FR.filter_by_selection(people, {"g": ["b"], "c": []}).count() == 2
    assert FR.filter_by_selection(people, {}).count() == 7
    top = FR.top_k(people.where("v IS NOT NULL"), [F.col("v").desc(), F.col("id")], 1, ["g"])
    assert sorted((r.g or "", r.id) for r in top.collect()) == [("", 6), ("a", 3), ("b", 4)]
    br = {(r.dimension, r.category): r.value for r in
          FR.breakdown_by_dimension(people, ["g", "c"], "v").collect()}
    assert br[("g", "a")] == 40.0 and br[("g", "unknown")] == 7.0 and br[("c", "unknown")] == 5.0
    assert sum(v for (d, _), v in br.items() if d == "g") == \
        sum(v for (d, _), v in br.items() if d == "c")


def test_string_calendar_and_numeric_columns(spark):
    df = spark.createDataFrame(
        [("  Hello  World ", dt.datetime(2024, 3, 4, 13, 5, tzinfo=dt.timezone.utc), -2.0)],
        "s string, ts timestamp, x double")
    r = FR.clean_strings(df, ["s"], [(r"\s+", " ")]).first()
    assert r.s == "hello world"
    cal = FR.calendar_columns(df, "ts").first()
    assert (cal.year, cal.quarter, cal.month, cal.day, cal.weekday) == (2024, 1, 3, 4, 0)
    num = FR.numeric_columns(df, "x", ["log1p", "sqrt", "abs", "power", "clip"],
                             clip_to=(-1.0, 1.0)).first()
    assert num.x_log1p is None and num.x_sqrt is None and num.x_abs == 2.0
    assert num.x_power == 4.0 and num.x_clip == -1.0


def test_generic_series_statistics(spark):
    rng = np.random.default_rng(11)
    x = [0.0]
    for _ in range(300):
        x.append(0.1 + 0.6 * x[-1] + rng.normal(scale=0.01))
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(x)],
                               "k string, t int, v double")
    fc = TS.ar1_forecast(df, "v", ["k"], "t", 3).orderBy("step").collect()
    assert fc[0].phi == pytest.approx(0.6, abs=0.05)
    assert fc[1].forecast == pytest.approx(fc[0].c + fc[0].phi * fc[0].forecast)
    acf = {r.lag: r.acf for r in TS.autocorrelation(df, "v", ["k"], "t", 2).collect()}
    s = pd.Series(x)
    d = s - s.mean()
    assert acf[1] == pytest.approx((d[1:].to_numpy() * d[:-1].to_numpy()).sum() / (d * d).sum())
    grp = spark.createDataFrame([("e", 1.0, True), ("e", 2.0, True), ("e", 4.0, False),
                                 ("e", 6.0, False), ("e", 3.0, True)],
                                "e string, v double, a boolean")
    w = ST.welch_test(grp, "e", "v", F.col("a"), ~F.col("a")).first()
    va, vb = np.var([1, 2, 3], ddof=1), np.var([4, 6], ddof=1)
    t = (2 - 5) / math.sqrt(va / 3 + vb / 2)
    assert w.t == pytest.approx(t) and 0 < w.p_value < 1


def _logistic(**params):
    from pyspark.ml.classification import LogisticRegression
    return LogisticRegression(labelCol="label", featuresCol="features", **params)


def test_resample_first_and_last(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = [("a", t0 + dt.timedelta(seconds=s), float(s)) for s in (50, 10, 30, 70)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    out = TS.resample(df, "ts", 60, {"o": ("first", "v"), "c": ("last", "v"),
                                     "hi": ("max", "v")}, ["k"])
    got = [(r.o, r.c, r.hi) for r in out.orderBy("period").collect()]
    assert got == [(10.0, 50.0, 50.0), (70.0, 70.0, 70.0)]


def test_top_k_overall_and_pivot_values(spark, people):
    top = FR.top_k(people.where("v IS NOT NULL"), [F.col("v").desc()], 2)
    assert [r.id for r in top.collect()] == [3, 1]
    wide = FR.pivot_table(people.where("g IS NOT NULL"), ["g"], "c", ["x", "y"], "v", "sum")
    cells = {r.g: (r.x, r.y) for r in wide.collect()}
    assert cells == {"a": (10.0, 30.0), "b": (None, None)}


def test_distinct_rows_are_dealt_to_tasks_by_their_number(spark):
    rows = spark.range(1000).selectExpr("if(id < 990, id % 300, null) AS k", "id % 300 AS v").where("k IS NOT NULL OR v = 90").coalesce(1)
    found = distinct_by(rows, ["k"], rows_per_task=20)
    per_task = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 30 and found.count() == 301
    assert found.where("k = v").count() == 300 and found.where("k IS NULL").first()["v"] == 90
