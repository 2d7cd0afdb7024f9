"""Monthly retraining of the direction model, without a look ahead.

Each month has a model of its own, fitted on the days whose outcome was known
before the month began.  Its scaling and the values for missing features come
from the same rows and are stored with it, so it forecasts a given row alike in
any later month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.evaluation import confusion_aggregates, score_columns
from tidemark.operators.learning import fit_boosted_trees, fit_side_by_side, prob_and_class
from tidemark.plans.models import (
    ModelData,
    Z_FEATURES,
    area_under_roc,
    gbt_classifier,
    raw_feature_rows,
    save_model,
    scaling_step,
)
from tidemark.session import job_store, stage

FIRST_MONTH = dt.date(2023, 10, 1)
MODEL_NAME = "dir_monthly"

_KEYS = ["instrument_id", "trade_date"]


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled instrument-day with its features, staged once."""
    d = ModelData(spark, root)
    labels = d.labels()
    return stage(raw_feature_rows(d.features_data.features())
                 .join(labels.where(F.col("label").isNotNull()), _KEYS))


def fit_before(rows: DataFrame, day: dt.date, **params) -> PipelineModel | None:
    """The model of all rows whose outcome was known before ``day``, with its
    scaling; None if there are no such rows."""
    known = rows.where(F.col("next_date") < F.lit(day))
    if known.isEmpty():
        return None
    scaling = scaling_step(known)
    trees = fit_boosted_trees(gbt_classifier(**{"maxIter": 20, **params}), scaling.transform(known), Z_FEATURES, _KEYS)
    return PipelineModel([scaling, *trees.stages])


def in_month(rows: DataFrame, month: dt.date) -> DataFrame:
    """The rows of the month that begins on ``month``; the bounds go into the scan."""
    return rows.where((F.col("trade_date") >= F.lit(month)) & (F.col("trade_date") <= F.last_day(F.lit(month))))


def monthly_models(rows: DataFrame, store: str, first: dt.date = FIRST_MONTH) -> dict[dt.date, PipelineModel]:
    """Fit and store the model of every month from ``first`` on that has rows.
    A month without earlier outcomes has no model."""
    months = [r[0] for r in rows.select(F.trunc("trade_date", "month").alias("month")).where(F.col("month") >= F.lit(first))
              .distinct().orderBy("month").collect()]
    models = fit_side_by_side(rows.sparkSession, lambda month: fit_before(rows, month), months)
    found = {month: model for month, model in zip(months, models) if model}
    for month, model in found.items():
        save_model(model, store, MODEL_NAME, f"{month:%Y-%m}", Z_FEATURES)
    return found


def forecasts_of(rows: DataFrame, model: PipelineModel, version: str) -> DataFrame:
    return prob_and_class(model.transform(rows)).select(
        *_KEYS, F.lit(version).alias("model_version"), F.col("label").cast("int"), "predicted_up", "prob_up")


def walk_forward(rows: DataFrame, store: str, first: dt.date = FIRST_MONTH) -> DataFrame:
    """Forecast every row of each month with that month's model.

    ``rows`` have an instrument, its day and next day, the raw features and the
    label.  Models and their scores per month (``scores``) are kept under
    ``store``."""
    found = None
    for month, model in monthly_models(rows, store, first).items():
        part = forecasts_of(in_month(rows, month), model, f"{month:%Y-%m}")
        found = part if found is None else found.union(part)
    if found is None:
        raise ValueError(f"no outcome is known before any month from {first} on")
    found = stage(found)
    scores = (found.groupBy("model_version").agg(*confusion_aggregates("label", "predicted_up"))
              .select("model_version", *score_columns()))
    scores.coalesce(1).write.mode("overwrite").parquet(f"{store}/scores")
    return found


def promote_models(rows: DataFrame, store: str, first: dt.date = FIRST_MONTH) -> DataFrame:
    """Test each month's model on that month against the live one, and promote
    it if its area under the ROC curve is larger.

    The first model goes live at once.  One row per month; the areas are NULL if
    the month has one label value only.  ``live`` under ``store`` records which
    version was live from when on."""
    spark, live, out = rows.sparkSession, None, []
    models = monthly_models(rows, store, first)
    sizes = dict(rows.groupBy(F.trunc("trade_date", "month")).count().collect())
    for month, model in models.items():
        version, own = f"{month:%Y-%m}", in_month(rows, month)
        scored = forecasts_of(own, model, "candidate")
        if live:
            # As stored, not as fitted.
            scored = scored.union(forecasts_of(own, PipelineModel.load(f"{store}/{MODEL_NAME}/{live}"), "champion"))
        auc = {r["model_version"]: r["auc"] for r in area_under_roc(stage(scored), ["model_version"]).collect()}
        candidate, champion = auc.get("candidate"), auc.get("champion")
        promoted = live is None or (candidate is not None and candidate > champion)
        out.append((version, sizes[month], live, candidate, champion, promoted))
        live = version if promoted else live
    found = spark.createDataFrame(out, "month string, n long, champion string, candidate_auc double, "
                                       "champion_auc double, promoted boolean")
    found.where("promoted").select(F.col("month").alias("version")).coalesce(1).write.mode("overwrite").parquet(f"{store}/live")
    return found


# ---------------------------------------------------------------- jobs


def walk_forward_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each month by a model that knew only what came before."""
    return walk_forward(labelled_rows(spark, root), job_store(spark, root, "monthly_models"))


def retrain_and_promote_model(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retraining, in which a model goes live only if it forecasts
    better than the live one."""
    return promote_models(labelled_rows(spark, root), job_store(spark, root, "promoted_models"))
