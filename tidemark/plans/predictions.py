"""Stored forecast evaluation: the model-performance dashboard panel.

Forecasts are re-run from time to time; the latest run per model, version,
instrument and as-of date is current.  A forecast is evaluated against the
realised direction of the adjusted close from its as-of date to the next
open day of the instrument's exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import monday_of
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.evaluation import (
    chi_square_2x2,
    confusion_aggregates,
    confusion_long,
    roc_points,
    score_columns,
)
from tidemark.plans.prices import PRICE_CTES, PriceData, direction
from tidemark.session import stage

MODEL_KEYS = ["model_name", "model_version"]
PREDICTION_KEYS = ["model_name", "model_version", "instrument_id", "as_of_date"]


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Latest run per model, version, instrument and as-of date."""
    return latest_per_key(predictions, PREDICTION_KEYS, ["created_at", "prediction_id"])


def with_outcomes(current: DataFrame, adjusted: DataFrame, instruments: DataFrame,
                  calendar: DataFrame) -> DataFrame:
    """Each current forecast next to the realised next-day direction."""
    labelled = direction(adjusted, current, instruments, calendar, "as_of_date")
    match = F.when(F.col("predicted_up").isNotNull() & F.col("up").isNotNull(),
                   F.col("predicted_up") == F.col("up"))
    return labelled.select("prediction_id", "model_name", "model_version", "instrument_id",
                           "as_of_date", "next_date", "predicted_up", "prob_up",
                           F.col("up").alias("actual_up"), match.alias("match"))


def _evaluated() -> F.Column:
    return F.col("predicted_up").isNotNull() & F.col("actual_up").isNotNull()


def model_counts(outcomes: DataFrame) -> DataFrame:
    """Confusion counts per model version over evaluated rows; versions
    without evaluated rows get zeros."""
    return outcomes.groupBy(*MODEL_KEYS).agg(
        *confusion_aggregates("actual_up", "predicted_up", _evaluated()))


def model_scores(outcomes: DataFrame) -> DataFrame:
    return model_counts(outcomes).select(*MODEL_KEYS, "tn", "fp", "fn", "tp",
                                         *score_columns())


def outcome_counts(outcomes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Successes, mistakes and error rate per model version and exchange."""
    rows = (outcomes.where(_evaluated())
            .join(instruments.select("instrument_id", "exchange"), "instrument_id"))
    return (rows.groupBy(*MODEL_KEYS, "exchange")
            .agg(F.count_if(F.col("match")).alias("successes"),
                 F.count_if(~F.col("match")).alias("mistakes"))
            .withColumn("error_rate", F.try_divide(
                F.col("mistakes").cast("double"), F.col("successes") + F.col("mistakes"))))


def sector_scores(outcomes: DataFrame, instruments: DataFrame) -> DataFrame:
    rows = (outcomes.where(_evaluated())
            .join(instruments.select("instrument_id",
                                     F.coalesce("sector", F.lit("unknown")).alias("sector")),
                  "instrument_id"))
    return (rows.groupBy(*MODEL_KEYS, "sector")
            .agg(*confusion_aggregates("actual_up", "predicted_up"))
            .select(*MODEL_KEYS, "sector", "tn", "fp", "fn", "tp", *score_columns()))


def roc_by_model(outcomes: DataFrame) -> DataFrame:
    """ROC points per model version.  The scored rows are staged once: the
    ROC operator reads them in several branches, and the outcome pipeline
    behind them (current forecasts, calendar, adjusted closes) is costly."""
    rows = stage(outcomes.where(F.col("prob_up").isNotNull() & F.col("actual_up").isNotNull())
                 .select(*MODEL_KEYS, "actual_up", "prob_up"))
    return roc_points(rows, MODEL_KEYS, "actual_up", "prob_up")


def weekly_accuracy(outcomes: DataFrame) -> DataFrame:
    """Accuracy per model version and week, and over the four weeks ending
    with it when all four have evaluated rows."""
    weekly = (outcomes.where(_evaluated())
              .groupBy(*MODEL_KEYS, monday_of("as_of_date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("match")).alias("hits")))
    span = (Window.partitionBy(*MODEL_KEYS).orderBy(F.unix_date("week_start"))
            .rangeBetween(-21, 0))
    return weekly.select(
        *MODEL_KEYS, "week_start", "n",
        (F.col("hits") / F.col("n")).alias("accuracy"),
        F.when(F.count(F.lit(1)).over(span) == 4,
               F.sum("hits").over(span) / F.sum("n").over(span)).alias("accuracy_4w"))


def independence_test(outcomes: DataFrame) -> DataFrame:
    counts = (outcomes.where(_evaluated()).groupBy(*MODEL_KEYS)
              .agg(*confusion_aggregates("actual_up", "predicted_up")))
    return chi_square_2x2(counts, MODEL_KEYS)


def publish_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the performance panel as the table the dashboard reads,
    replacing its previous content, and return it read back.  The panel is
    one row per model version, so it is written as a single file."""
    panel.coalesce(1).write.mode("overwrite").parquet(path)
    return panel.sparkSession.read.parquet(path)


class PredictionData:
    def __init__(self, spark: SparkSession, root: str):
        self.prices = PriceData(spark, root)
        self.tables = self.prices.tables
        self._outcomes = None

    def current(self) -> DataFrame:
        return current_predictions(self.tables.model_predictions)

    def outcomes(self) -> DataFrame:
        if self._outcomes is None:
            self._outcomes = with_outcomes(self.current(), self.prices.adjusted(),
                                           self.tables.instruments,
                                           self.tables.exchange_calendar)
        return self._outcomes


# ---------------------------------------------------------------- jobs


def latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The current forecast per model, version, instrument and as-of date."""
    return PredictionData(spark, root).current()


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Each current forecast next to the realised next-day direction."""
    return PredictionData(spark, root).outcomes()


def evaluate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and scores per model version: the performance panel."""
    return model_scores(PredictionData(spark, root).outcomes())


def confusion_matrix_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Long-form 2x2 confusion matrix per model version, zeros included."""
    return confusion_long(model_counts(PredictionData(spark, root).outcomes()), MODEL_KEYS)


def prediction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Successes, mistakes and error rate per model version and exchange."""
    d = PredictionData(spark, root)
    return outcome_counts(d.outcomes(), d.tables.instruments)


def classification_scores_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and scores per model version and sector."""
    d = PredictionData(spark, root)
    return sector_scores(d.outcomes(), d.tables.instruments)


def roc_curve_by_model(spark: SparkSession, root: str) -> DataFrame:
    """ROC points and AUC per model version from forecast probabilities."""
    return roc_by_model(PredictionData(spark, root).outcomes())


def accuracy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and four-week accuracy per model version."""
    return weekly_accuracy(PredictionData(spark, root).outcomes())


def prediction_independence_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of predicted against realised direction per model."""
    return independence_test(PredictionData(spark, root).outcomes())


# --------------------------------------------------- DuckDB statements

PREDICTION_CTES = f"""{PRICE_CTES},
curpred AS (
  SELECT * FROM model_predictions
  QUALIFY row_number() OVER (PARTITION BY model_name, model_version, instrument_id, as_of_date
                             ORDER BY created_at DESC, prediction_id DESC) = 1),
outcomes AS (
  SELECT p.prediction_id, p.model_name, p.model_version, p.instrument_id, p.as_of_date,
         (SELECT min(c.cal_date) FROM exchange_calendar c
          WHERE c.exchange = i.exchange AND c.is_open AND c.cal_date > p.as_of_date) AS next_date,
         p.predicted_up, p.prob_up
  FROM curpred p LEFT JOIN instruments i USING (instrument_id)),
av AS (
  SELECT o.*, CASE WHEN a0.adjusted_close IS NOT NULL AND a1.adjusted_close IS NOT NULL
                   THEN CAST(a1.adjusted_close > a0.adjusted_close AS INTEGER) END AS actual_up
  FROM outcomes o
  LEFT JOIN adjusted a0 ON a0.instrument_id = o.instrument_id AND a0.trade_date = o.as_of_date
  LEFT JOIN adjusted a1 ON a1.instrument_id = o.instrument_id AND a1.trade_date = o.next_date),
avp AS (SELECT *, CASE WHEN predicted_up IS NOT NULL AND actual_up IS NOT NULL
                       THEN predicted_up = actual_up END AS match FROM av),
ev AS (SELECT * FROM avp WHERE predicted_up IS NOT NULL AND actual_up IS NOT NULL),
cnt AS (
  SELECT model_name, model_version,
    count(*) FILTER (WHERE predicted_up IS NOT NULL AND actual_up = 0 AND predicted_up = 0) AS tn,
    count(*) FILTER (WHERE predicted_up IS NOT NULL AND actual_up = 0 AND predicted_up = 1) AS fp,
    count(*) FILTER (WHERE predicted_up IS NOT NULL AND actual_up = 1 AND predicted_up = 0) AS fn,
    count(*) FILTER (WHERE predicted_up IS NOT NULL AND actual_up = 1 AND predicted_up = 1) AS tp
  FROM avp GROUP BY 1, 2)
"""

CURRENT_PREDICTIONS_SQL = f"WITH {PREDICTION_CTES} SELECT * FROM curpred"

OUTCOMES_SQL = f"WITH {PREDICTION_CTES} SELECT * FROM avp"

MODEL_SCORES_SQL = f"""WITH {PREDICTION_CTES}
SELECT model_name, model_version, tn, fp, fn, tp,
       (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM cnt
"""

CONFUSION_LONG_SQL = f"""WITH {PREDICTION_CTES}
SELECT model_name, model_version, 0 AS actual, 0 AS predicted, tn AS n FROM cnt
UNION ALL SELECT model_name, model_version, 0, 1, fp FROM cnt
UNION ALL SELECT model_name, model_version, 1, 0, fn FROM cnt
UNION ALL SELECT model_name, model_version, 1, 1, tp FROM cnt
"""

OUTCOME_COUNTS_SQL = f"""WITH {PREDICTION_CTES}
SELECT e.model_name, e.model_version, i.exchange,
       count(*) FILTER (WHERE match) AS successes, count(*) FILTER (WHERE NOT match) AS mistakes,
       count(*) FILTER (WHERE NOT match) / count(*) AS error_rate
FROM ev e JOIN instruments i USING (instrument_id) GROUP BY 1, 2, 3
"""

SECTOR_SCORES_SQL = f"""WITH {PREDICTION_CTES},
c AS (
  SELECT e.model_name, e.model_version, coalesce(i.sector, 'unknown') AS sector,
         count(*) FILTER (WHERE actual_up = 0 AND predicted_up = 0) AS tn,
         count(*) FILTER (WHERE actual_up = 0 AND predicted_up = 1) AS fp,
         count(*) FILTER (WHERE actual_up = 1 AND predicted_up = 0) AS fn,
         count(*) FILTER (WHERE actual_up = 1 AND predicted_up = 1) AS tp
  FROM ev e JOIN instruments i USING (instrument_id) GROUP BY 1, 2, 3)
SELECT *, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM c
"""

ROC_SQL = f"""WITH {PREDICTION_CTES},
r AS (SELECT model_name, model_version, prob_up, actual_up FROM avp
      WHERE prob_up IS NOT NULL AND actual_up IS NOT NULL),
tot AS (SELECT model_name, model_version, count(*) FILTER (WHERE actual_up = 1) AS P,
               count(*) FILTER (WHERE actual_up = 0) AS N FROM r GROUP BY 1, 2),
th AS (SELECT DISTINCT model_name, model_version, prob_up AS threshold FROM r),
pts AS (
  SELECT th.model_name, th.model_version, th.threshold,
         (SELECT count(*) FROM r WHERE r.model_name = th.model_name
            AND r.model_version = th.model_version AND r.actual_up = 1
            AND r.prob_up >= th.threshold) / nullif(t.P, 0) AS tpr,
         (SELECT count(*) FROM r WHERE r.model_name = th.model_name
            AND r.model_version = th.model_version AND r.actual_up = 0
            AND r.prob_up >= th.threshold) / nullif(t.N, 0) AS fpr
  FROM th JOIN tot t USING (model_name, model_version)),
seg AS (
  SELECT *, lag(fpr, 1, 0) OVER w AS fpr0, lag(tpr, 1, 0) OVER w AS tpr0
  FROM pts WINDOW w AS (PARTITION BY model_name, model_version ORDER BY threshold DESC)),
auc AS (SELECT model_name, model_version, sum((fpr - fpr0) * (tpr + tpr0) / 2) AS auc
        FROM seg GROUP BY 1, 2)
SELECT p.model_name, p.model_version, p.threshold, p.tpr, p.fpr, a.auc
FROM pts p JOIN auc a USING (model_name, model_version)
"""

WEEKLY_ACCURACY_SQL = f"""WITH {PREDICTION_CTES},
w AS (SELECT model_name, model_version,
             CAST(as_of_date - (isodow(as_of_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
             count(*) AS n, count(*) FILTER (WHERE match) AS hits
      FROM ev GROUP BY 1, 2, 3)
SELECT a.model_name, a.model_version, a.week_start, a.n, a.hits / a.n AS accuracy,
       CASE WHEN (SELECT count(*) FROM w b WHERE b.model_name = a.model_name
                  AND b.model_version = a.model_version
                  AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start) = 4
            THEN (SELECT sum(hits) / sum(n) FROM w b WHERE b.model_name = a.model_name
                  AND b.model_version = a.model_version
                  AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start)
       END AS accuracy_4w
FROM w a
"""

INDEPENDENCE_SQL = f"""WITH {PREDICTION_CTES},
c AS (
  SELECT model_name, model_version,
         CAST(count(*) FILTER (WHERE actual_up = 0 AND predicted_up = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE actual_up = 0 AND predicted_up = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_up = 1 AND predicted_up = 0) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_up = 1 AND predicted_up = 1) AS DOUBLE) AS tp
  FROM ev GROUP BY 1, 2),
m AS (SELECT *, tn + fp + fn + tp AS n, tn + fp AS a0, fn + tp AS a1, tn + fn AS p0,
             fp + tp AS p1 FROM c)
SELECT model_name, model_version, CAST(n AS BIGINT) AS n,
       CASE WHEN a0 > 0 AND a1 > 0 AND p0 > 0 AND p1 > 0 THEN
         power(tn - a0 * p0 / n, 2) / (a0 * p0 / n) + power(fp - a0 * p1 / n, 2) / (a0 * p1 / n)
         + power(fn - a1 * p0 / n, 2) / (a1 * p0 / n) + power(tp - a1 * p1 / n, 2) / (a1 * p1 / n)
       END AS chi2,
       1 AS dof
FROM m
"""
