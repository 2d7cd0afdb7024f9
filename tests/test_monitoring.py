"""Price audits, feature drift, event studies and closest peers against DuckDB
and NumPy."""

import datetime as dt

import numpy as np
import pytest

from tests.oracle import assert_same, data_root, duckdb_result
from tidemark.plans import comparison as C
from tidemark.plans import monitoring as M
from tidemark.plans.prices import load_daily_prices


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (M.forecast_price_audit, M.PRICE_AUDIT_SQL, ["prediction_id"]),
    (C.corporate_action_event_study, C.EVENT_STUDY_SQL, ["action_type", "offset"]),
    (C.closest_peers, C.CLOSEST_PEERS_SQL, ["instrument_id", "rank"]),
], ids=["price_audit", "event_study", "closest_peers"])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key, rtol=1e-7)


def test_drift_equals_numpy(spark):
    rng = np.random.default_rng(5)
    base, march = rng.normal(size=300).round(1), rng.normal(0.5, 2, size=200).round(1)
    day = lambda month: dt.date(2024, month, 9)
    schema = "trade_date date, x double, same double, none double"
    reference = spark.createDataFrame([(day(1), float(v), 2.0, None) for v in base] + [(day(1), None, None, None)], schema)
    rows = spark.createDataFrame([(day(3), float(v), 2.0, 1.0) for v in march]
                                 + [(day(4), None, 3.0, None), (day(2), 1.0, 1.0, 1.0)], schema)
    got = {(r["feature"], r["month"].month): r[2:] for r in M.drift(rows, reference, ["x", "same", "none"], dt.date(2024, 3, 1)).collect()}
    at = np.union1d(base, march)
    ks = np.abs([(base <= v).mean() - (march <= v).mean() for v in at]).max()
    assert got["x", 3] == pytest.approx((200, 0, (march.mean() - base.mean()) / base.std(), ks))
    assert got["x", 4] == (0, 1, None, None)
    assert got["same", 3] == (200, 0, None, 0.0) and got["same", 4] == (1, 0, None, 1.0)
    assert got["none", 3] == (200, 0, None, None) and len(got) == 6


def test_distances_of_many_samples_rank_the_reference_once(spark):
    rng = np.random.default_rng(8)
    base, samples = rng.normal(size=400).round(1), {m: rng.normal(m / 5, 1 + m / 9, size=30 + m).round(1) for m in range(12)}
    reference = spark.createDataFrame([("x", float(v)) for v in base], "feature string, value double")
    rows = spark.createDataFrame([("x", m, float(v)) for m, s in samples.items() for v in s] + [("y", 0, 1.0), ("x", 12, None)],
                                 "feature string, month long, value double")
    got = {tuple(r)[:2]: r["ks"] for r in M.distribution_distance(rows, reference, ["feature"], "month").collect()}
    ks = lambda s: max(abs((base <= v).mean() - (s <= v).mean()) for v in np.union1d(base, s))
    assert got == pytest.approx({("x", m): ks(s) for m, s in samples.items()} | {("y", 0): None})


def test_peers_do_not_depend_on_blocks(spark, monkeypatch):
    rng = np.random.default_rng(6)
    market = rng.normal(0, 0.01, 80)
    series = {i: market * (i % 4) + rng.normal(0, 0.01, 80) for i in range(12)} | {12: np.full(80, 0.1), 13: market[:50]}
    first = dt.date(2024, 1, 1)
    rows = [(i, first + dt.timedelta(days=d), float(v)) for i, s in series.items() for d, v in enumerate(s)]
    table = spark.createDataFrame(rows, "instrument_id long, trade_date date, ret double")

    def peers():
        return {(r[0], r[1]): (r[2], r[3], round(r[4], 9)) for r in C.most_alike(table, "ret").collect()}

    whole = peers()
    monkeypatch.setattr(C, "_BLOCK_SERIES", 4)
    assert peers() == whole and len(whole) == 60
    alike = np.corrcoef([series[i] for i in range(12)]) - 2 * np.eye(12)
    assert all(whole[i, 1][0] == alike[i].argmax() for i in range(12))


def test_drift_report_covers_every_bar(spark):
    root = data_root("sf0.001")
    got = M.feature_drift_report(spark, root).toPandas()
    assert not got.duplicated(["feature", "month"]).any() and got["month"].min() == dt.date(2023, 10, 1)
    bars = load_daily_prices(spark, root).where("trade_date >= '2023-10-01'").count()
    assert (got.groupby("feature")[["n", "missing"]].sum().sum(axis=1) == bars).all() and got["feature"].nunique() == 4
    assert got["ks"].between(0, 1).all() and got["mean_shift"].notna().all()
