"""Monthly retraining on a planted rule, and the prediction store over several
daily runs."""

import datetime as dt
from functools import partial

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.oracle import data_root
from tidemark.plans import models, walk_forward
from tidemark.plans.features import indicator_features

FIRST = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def planted(spark):
    """Feature rows whose label is made up: 1 where the RSI is over 50."""
    rows = walk_forward.labelled_rows(spark, data_root("sf0.01"))
    return rows.withColumn("label", F.when(F.col("rsi_14") > 50, 1).otherwise(0)).cache()


def test_monthly_models_learn_a_rule_and_never_look_ahead(spark, planted, tmp_path):
    got = walk_forward.walk_forward(planted, f"{tmp_path}/all", FIRST).cache()
    assert got.count() == planted.where(F.col("trade_date") >= F.lit(FIRST)).count()
    assert got.where("prob_up < 0 or prob_up > 1 or predicted_up <> cast(prob_up >= 0.5 as int)").isEmpty()
    known = got.join(planted.where("rsi_14 is not null").select("instrument_id", "trade_date"), ["instrument_id", "trade_date"])
    auc = models.area_under_roc(known, ["model_version"]).collect()
    assert {r["model_version"] for r in auc} == {"2024-01", "2024-02", "2024-03"} and min(r["auc"] for r in auc) >= 0.95
    assert spark.read.parquet(f"{tmp_path}/all/scores").where("accuracy > 0.9").count() == 3
    # Without the later months, and with other labels there, January stays.
    early = planted.where("trade_date < '2024-02-01'").withColumn("label", F.when(
        F.col("trade_date") < F.lit(FIRST), F.col("label")).otherwise(1 - F.col("label")))
    again = walk_forward.walk_forward(early, f"{tmp_path}/early", FIRST)
    same = ["instrument_id", "trade_date", "prob_up"]
    assert again.select(same).exceptAll(got.select(same)).isEmpty() and again.count() > 100


def test_only_better_models_go_live(spark, planted, tmp_path):
    # The rule turns around in February, so January's model is the better one in March.
    rows = planted.withColumn("label", F.when(
        F.trunc("trade_date", "month") == F.lit("2024-02-01").cast("date"), 1 - F.col("label")).otherwise(F.col("label")))
    got = walk_forward.promote_models(rows, str(tmp_path), FIRST).orderBy("month").collect()
    assert [r["month"] for r in got] == ["2024-01", "2024-02", "2024-03"]
    assert got[0]["champion"] is None and got[0]["champion_auc"] is None and got[0]["promoted"]
    live = "2024-01"
    for r in got[1:]:
        assert r["champion"] == live and r["promoted"] == (r["candidate_auc"] > r["champion_auc"])
        live = r["month"] if r["promoted"] else live
    assert got[1]["candidate_auc"] < 0.1


def test_a_stored_model_of_merged_rows_forecasts_alike(spark, planted, tmp_path, monkeypatch):
    monkeypatch.setattr(walk_forward, "fit_boosted_trees", partial(walk_forward.fit_boosted_trees, merge_from=1))
    model = walk_forward.fit_before(planted, FIRST)
    models.save_model(model, str(tmp_path), "m", "1", models.Z_FEATURES)
    own = walk_forward.in_month(planted, FIRST)
    assert own.count() == planted.where("trunc(trade_date, 'month') = '2024-01-01'").count()
    a, b = (walk_forward.forecasts_of(own, m, "1") for m in (model, models.load_model(str(tmp_path), "m")[0]))
    assert a.count() == own.count() and a.exceptAll(b).isEmpty()
    assert models.area_under_roc(a.join(own.where("rsi_14 is not null").select("instrument_id", "trade_date"), [
        "instrument_id", "trade_date"]), ["model_version"]).first()["auc"] >= 0.95


def test_daily_runs_append_and_the_last_is_published(spark):
    root = data_root("sf0.001")
    before = models.stored_predictions(spark, root).count()
    first = models.score_latest_day(spark, root).collect()
    second = {r["instrument_id"]: r for r in models.score_latest_day(spark, root).collect()}
    store = models.stored_predictions(spark, root)
    assert store.count() == before + 2 * len(first)
    assert store.select("prediction_id").distinct().count() == store.count()
    published = {r["instrument_id"]: r for r in models.publish_forecasts(spark, root).collect()}
    latest = {r[0]: r[1] for r in indicator_features(spark, root).groupBy("instrument_id").agg(F.max("trade_date")).collect()}
    assert set(published) == set(latest) == set(second)
    for i, r in published.items():
        assert (r["prediction_id"], r["prob_up"], r["as_of_date"]) == (second[i]["prediction_id"], second[i]["prob_up"], latest[i])
        assert r["hit_rate"] == (r["successes"] / r["evaluated"] if r["evaluated"] else None)
    assert sum(r["evaluated"] for r in published.values()) > 0
    # A day's forecasts don't depend on the run: scaling is part of the stored model.
    assert {(r["instrument_id"], r["prob_up"]) for r in first} == {(i, r["prob_up"]) for i, r in second.items()}
    model, _ = models.load_model(models.job_store(spark, root, "models"), models.GBT_MODEL_NAME)
    assert isinstance(model, PipelineModel) and "z_rsi_14" in model.stages[0].getStatement()
