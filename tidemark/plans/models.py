"""Next-day direction models: labels, splits, features, training and scoring.

Labels say whether the adjusted close rises on the next open day of the
instrument's exchange.  The split is by time with no look-ahead across the
cut.  Scalers and encoders are fitted on training rows only.  Models are
MLlib estimators, fitted on executors; only the fitted parameters (a few
trees or coefficients) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators import evaluation
from tidemark.operators.learning import fit_pipeline, fit_side_by_side, in_key_order, prob_and_class
from tidemark.plans.analytics import market_pairs, market_regression
from tidemark.plans.features import FeatureData
from tidemark.plans.predictions import PredictionData
from tidemark.plans.prices import PRICE_CTES, PriceData, direction
from tidemark.session import job_store, read_if_present, stage
from tidemark.sources.tables import MarketTables

# First day of the test period.
CUTOFF = dt.date(2023, 10, 2)
SEED = 42
Z_FEATURES = ["z_ret_1d", "z_rsi_14", "z_macd_hist", "z_atr_rel"]
INDEX_FEATURES = ["sector_index", "exchange_index", "asset_class_index"]
GBT_FEATURES = Z_FEATURES + INDEX_FEATURES
GBT_PARAMS = {"maxIter": 40, "maxDepth": 4, "stepSize": 0.1, "seed": SEED}
GBT_MODEL_NAME = "dir_gbt"


# ------------------------------------------------------------ datasets


def direction_labels_of(adjusted: DataFrame, instruments: DataFrame,
                        calendar: DataFrame) -> DataFrame:
    keys = adjusted.select("instrument_id", "trade_date")
    return (direction(adjusted, keys, instruments, calendar, "trade_date")
            .select("instrument_id", "trade_date", "next_date", F.col("up").alias("label")))


def assign_split(labels: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Train rows end before the cut (their next day too); test rows start
    on it; rows whose next day crosses the cut are left out."""
    c = F.lit(cutoff)
    split = (F.when(F.col("next_date") < c, "train")
             .when(F.col("trade_date") >= c, "test"))
    return (labels.where(F.col("label").isNotNull())
            .select("instrument_id", "trade_date", "next_date", "label", split.alias("split"))
            .where(F.col("split").isNotNull()))


RAW_FEATURES = ["ret_1d", "rsi_14", "macd_hist", "atr_rel"]


def raw_feature_rows(features: DataFrame) -> DataFrame:
    return features.select("instrument_id", "trade_date", "ret_1d", "rsi_14", "macd_hist",
                           F.try_divide("atr_14", "close").alias("atr_rel"))


def fit_standardiser(train_rows: DataFrame) -> F.Column:
    """Mean and population deviation of each raw feature over training
    rows, as one struct evaluated once by Spark (a scalar subquery)."""
    return train_rows.select(F.struct(
        *[F.avg(c).alias(f"m_{c}") for c in RAW_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in RAW_FEATURES]).alias("p")).scalar()


def apply_standardiser(rows: DataFrame, fitted: F.Column) -> list[F.Column]:
    return [F.when(fitted[f"s_{c}"] > 0,
                   (F.col(c) - fitted[f"m_{c}"]) / fitted[f"s_{c}"]).alias(f"z_{c}")
            for c in RAW_FEATURES]


def scaling_step(train_rows: DataFrame) -> SQLTransformer:
    """A pipeline stage that adds the z-scores of the raw features, with 0, the
    training mean, where one is missing.  What was fitted on the training rows
    is stored with the model."""
    fitted = train_rows.agg(*[f(c) for c in RAW_FEATURES for f in (F.avg, F.stddev_pop)]).first()
    scaled = [f"coalesce(({c} - {mean!r}D) / {deviation!r}D, 0D) AS z_{c}" if deviation else f"0D AS z_{c}"
              for c, mean, deviation in zip(RAW_FEATURES, fitted[::2], fitted[1::2])]
    return SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")


def standardise(raw_rows: DataFrame, assignment: DataFrame) -> DataFrame:
    """z-scores of the raw model features with mean and population deviation
    fitted on training rows."""
    rows = raw_rows.join(
        assignment.select("instrument_id", "trade_date", "split"),
        ["instrument_id", "trade_date"])
    fitted = fit_standardiser(rows.where(F.col("split") == "train"))
    return rows.select("instrument_id", "trade_date", "split",
                       *apply_standardiser(rows, fitted))


CATEGORY_COLUMNS = (("sector", "sector_index"), ("exchange", "exchange_index"),
                    ("asset_class", "asset_class_index"))


def categories(instruments: DataFrame) -> DataFrame:
    """The categories of each instrument, with funds' sector as unknown."""
    return instruments.select("instrument_id", "listed_on",
                              F.coalesce("sector", F.lit("unknown")).alias("sector"),
                              "exchange", "asset_class")


def fit_category_indexes(instruments: DataFrame, cutoff=CUTOFF) -> PipelineModel:
    """Alphabetical index of sector, exchange and asset class, fitted on
    instruments listed before the cut; unseen values get the next index."""
    indexers = [StringIndexer(inputCol=c, outputCol=o, stringOrderType="alphabetAsc",
                              handleInvalid="keep") for c, o in CATEGORY_COLUMNS]
    return Pipeline(stages=indexers).fit(categories(instruments).where(F.col("listed_on") < F.lit(cutoff)))


def category_indexes(instruments: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """The fitted index of each instrument's categories."""
    return fit_category_indexes(instruments, cutoff).transform(categories(instruments)).select(
        "instrument_id", *[F.col(o).cast("int").alias(o) for _, o in CATEGORY_COLUMNS])


def model_rows(scaled: DataFrame, indexes: DataFrame, assignment: DataFrame,
               fill_missing: bool = True) -> DataFrame:
    """One row per labelled instrument-day with every feature and the label.
    Missing z-scores become 0, the training mean."""
    rows = (scaled.join(indexes, "instrument_id")
            .join(assignment.select("instrument_id", "trade_date", "next_date", "label"),
                  ["instrument_id", "trade_date"]))
    if fill_missing:
        rows = rows.fillna(0.0, subset=Z_FEATURES)
    return rows


def gbt_classifier(**params) -> GBTClassifier:
    merged = {**GBT_PARAMS, **params}
    return GBTClassifier(labelCol="label", featuresCol="features", **merged)


def area_under_roc(scored: DataFrame, by: list[str]) -> DataFrame:
    """Exact trapezoid AUC per group (ties count half)."""
    return evaluation.area_under_roc(scored, by, "label", "prob_up")


def model_version(features: list[str], params: dict, train_rows: DataFrame) -> str:
    """A version derived from what defines the model: features, parameters and
    the training rows."""
    rows = train_rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(train_rows.columns)).cast("decimal(38,0)"))).first()
    text = json.dumps({"features": features, "params": params, "rows": [str(v) for v in rows]}, sort_keys=True)
    return "v" + hashlib.sha1(text.encode()).hexdigest()[:10]


def save_model(model: PipelineModel, store: str, name: str, version: str, features: list[str]) -> None:
    """Keep a fitted model under ``store`` and enter it in the register there;
    the last entry of a name is its live model."""
    spark = SparkSession.active()
    model.write().overwrite().save(f"{store}/{name}/{version}")
    spark.createDataFrame([(name, version, features)], "name string, version string, features array<string>").withColumn(
        "stored_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store}/register")


def load_model(store: str, name: str) -> tuple[PipelineModel, str] | None:
    """The live model of a name and its version, if there is one."""
    register = read_if_present(SparkSession.active(), f"{store}/register")
    last = register and register.where(F.col("name") == name).orderBy(F.desc("stored_at")).first()
    return (PipelineModel.load(f"{store}/{name}/{last['version']}"), last["version"]) if last else None


class ModelData:
    """Labelled, split and scaled model rows over one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.features_data = FeatureData(spark, root)
        self.prices = self.features_data.prices
        self._memo: dict[str, DataFrame] = {}

    def adjusted(self) -> DataFrame:
        """The adjusted closes of the staged bars, staged once: the labels read
        them three times, the returns once more."""
        self.features_data.bars()
        return self.prices.staged("adjusted")

    def returns(self) -> DataFrame:
        self.adjusted()
        return self.prices.returns()

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def labels(self) -> DataFrame:
        p = self.prices
        return self._get("labels", lambda: direction_labels_of(
            self.adjusted(), p.instruments, p.calendar))

    def assignment(self) -> DataFrame:
        """The split, staged once: scaling, features and labels each read it."""
        return self._get("assignment", lambda: stage(assign_split(self.labels())))

    def raw_features(self) -> DataFrame:
        """The raw model features, staged once: fitting the scaling and applying
        it each read them."""
        self.adjusted()
        return self._get("raw_features", lambda: stage(raw_feature_rows(self.features_data.features())))

    def scaled(self) -> DataFrame:
        return self._get("scaled", lambda: standardise(self.raw_features(), self.assignment()))

    def indexes(self) -> DataFrame:
        return self._get("indexes", lambda: category_indexes(self.prices.instruments))

    def rows(self) -> DataFrame:
        """Model rows, staged once: every fit and score below reads them."""
        return self._get("rows", lambda: stage(model_rows(
            self.scaled(), self.indexes(), self.assignment())))


# ------------------------------------------------------------ training


def train_and_score(rows: DataFrame, estimator, features: list[str]):
    train = in_key_order(rows.where(F.col("split") == "train"), ["instrument_id", "trade_date"])
    test = rows.where(F.col("split") == "test")
    model = fit_pipeline(estimator, train, features)
    scored = prob_and_class(model.transform(test))
    return model, scored.select("instrument_id", "trade_date", "label", "prob_up",
                                "predicted_up")


def grouped_folds(rows: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Fold by instrument from a hash, independent of partitioning."""
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "instrument_id"),
                                          F.lit(folds)).cast("int"))


def cross_validate_depth(rows: DataFrame, depths=(2, 4, 6), folds: int = 3) -> DataFrame:
    """Mean held-out AUC per tree depth; the best (ties to the smaller
    depth) is chosen."""
    spark = rows.sparkSession
    data = grouped_folds(rows.where(F.col("split") == "train"), folds)

    def held_out_auc(case):
        depth, k = case
        _, scored = train_and_score(
            data.withColumn("split", F.when(F.col("fold") == k, "test").otherwise("train")),
            gbt_classifier(maxDepth=depth), GBT_FEATURES)
        auc = area_under_roc(scored.withColumn("g", F.lit(1)), ["g"]).first()
        return None if auc is None else auc["auc"]

    found = fit_side_by_side(spark, held_out_auc, [(depth, k) for depth in depths for k in range(folds)])
    results = []
    for i, depth in enumerate(depths):
        aucs = found[i * folds:(i + 1) * folds]
        valid = [a for a in aucs if a is not None]
        results.append((depth, float(np.mean(valid)) if valid else None, aucs))
    best = max((r for r in results if r[1] is not None), key=lambda r: (r[1], -r[0]),
               default=None)
    out = [(d, m, [float(a) if a is not None else None for a in a_list],
            best is not None and d == best[0]) for d, m, a_list in results]
    return spark.createDataFrame(
        out, "max_depth int, mean_auc double, fold_aucs array<double>, chosen boolean")


def kmeans_profiles(valid_returns: DataFrame, betas: DataFrame, min_returns: int = 60):
    prof = (valid_returns.groupBy("instrument_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_ret"),
                 F.stddev_samp("ret").alias("std_ret"))
            .where(F.col("n") >= min_returns)
            .join(betas.where(F.col("beta").isNotNull()).select("instrument_id", "beta"),
                  "instrument_id"))
    cols = ["mean_ret", "std_ret", "beta"]
    fitted = prof.select(F.struct(*[F.avg(c).alias(f"m_{c}") for c in cols],
                                  *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])).scalar()
    return prof.select("instrument_id", *[
        F.coalesce(F.try_divide(F.col(c) - fitted[f"m_{c}"], fitted[f"s_{c}"]),
                   F.lit(0.0)).alias(c) for c in cols]), cols


def stable_kmeans(points: DataFrame, cols: list[str], k: int = 5, seed: int = SEED):
    """k-means from MLlib, then Lloyd rounds until every point is nearest to
    the mean of its own cluster.  A cluster that a round empties restarts at the
    point farthest from its centre.  Every round lowers the sum of squares, so
    the rounds end.  Returns (assignments, centres, wcss)."""
    model = fit_pipeline(KMeans(k=k, seed=seed, featuresCol="features",
                                predictionCol="cluster"), points, cols)
    assigned = stage(model.transform(points).select("instrument_id", *cols,
                                                    F.col("cluster").cast("int")))
    while True:
        # k centres of a few coordinates each: model parameters, not data.
        centres = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        square = {int(c["cluster"]): sum((F.col(x) - F.lit(float(c[x]))) ** 2 for x in cols) for c in centres}
        own = F.coalesce(*[F.when(F.col("cluster") == n, d) for n, d in square.items()])
        near = F.least(F.struct(own.alias("d"), F.col("cluster").alias("k")),
                       *[F.struct(d.alias("d"), F.lit(n).alias("k")) for n, d in square.items()])
        placed = stage(assigned.withColumn("own", own).withColumn("near", near))
        lost = [n for n in range(k) if n not in square]
        far = placed.where("own > 0").orderBy(F.desc("own"), "instrument_id").limit(len(lost)).collect() if lost else []
        if far:
            new = F.coalesce(*[F.when(F.col("instrument_id") == row["instrument_id"], n) for row, n in zip(far, lost)],
                             F.col("cluster"))
        elif placed.where("near.d < own").isEmpty():
            break
        else:
            new = F.when(F.col("near.d") < F.col("own"), F.col("near.k")).otherwise(F.col("cluster"))
        assigned = placed.select("instrument_id", *cols, new.alias("cluster"))
    centres = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols])
    wcss = (assigned.join(centres.select("cluster", *[F.col(c).alias(f"c_{c}") for c in cols]),
                          "cluster")
            .agg(F.sum(sum((F.col(c) - F.col(f"c_{c}")) ** 2 for c in cols)).alias("wcss")))
    return assigned, centres, wcss


def principal_components(scaled: DataFrame, cols: list[str]) -> DataFrame:
    """Eigen-decomposition of the sample covariance of the centred features.

    The covariance matrix is one aggregate row (features x features); only
    that small matrix is decomposed on the driver."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    rows = scaled.where(complete)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    cov = rows.agg(*[F.covar_samp(a, b).alias(f"{a}|{b}") for a, b in pairs]).first()
    m = np.zeros((len(cols), len(cols)))
    for a, b in pairs:
        v = cov[f"{a}|{b}"]
        m[cols.index(a), cols.index(b)] = m[cols.index(b), cols.index(a)] = v
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1]
    total = float(vals.sum())
    out = []
    for comp, j in enumerate(order, start=1):
        vec = vecs[:, j]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        for f, load in zip(cols, vec):
            out.append((comp, f, float(load), float(vals[j] / total) if total else None))
    return scaled.sparkSession.createDataFrame(
        out, "component int, feature string, loading double, explained_ratio double")


# ---------------------------------------------------------------- jobs


def direction_labels(spark: SparkSession, root: str) -> DataFrame:
    """Whether the adjusted close rises on the exchange's next open day."""
    return ModelData(spark, root).labels()


def train_test_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Time split of labelled days without look-ahead across the cut."""
    return ModelData(spark, root).assignment().select("instrument_id", "trade_date",
                                                      "label", "split")


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Model features standardised with training-row statistics."""
    return ModelData(spark, root).scaled()


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical indexes of sector, exchange and asset class."""
    return category_indexes(PriceData(spark, root).instruments)


def train_boosted_direction(spark: SparkSession, root: str) -> DataFrame:
    """Fit the main model, store it with its scaling and category indexes, and
    return its test predictions."""
    d = ModelData(spark, root)
    model, scored = train_and_score(d.rows(), gbt_classifier(), GBT_FEATURES)
    train = d.assignment().where(F.col("split") == "train").select("instrument_id", "trade_date")
    scaling = scaling_step(d.raw_features().join(train, ["instrument_id", "trade_date"]))
    whole = PipelineModel([scaling, *fit_category_indexes(d.prices.instruments).stages, *model.stages])
    version = model_version(GBT_FEATURES, GBT_PARAMS, d.rows().where(F.col("split") == "train"))
    save_model(whole, job_store(spark, root, "models"), GBT_MODEL_NAME, version, GBT_FEATURES)
    return scored


def train_logistic_direction(spark: SparkSession, root: str) -> DataFrame:
    """Fit the logistic baseline; its intercept and coefficients are written
    beside the model store."""
    rows = ModelData(spark, root).rows()
    model, scored = train_and_score(
        rows, LogisticRegression(labelCol="label", featuresCol="features", maxIter=100),
        Z_FEATURES)
    lr = model.stages[-1]
    coefs = [("intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(Z_FEATURES, lr.coefficients.toArray())]
    spark.createDataFrame(coefs, "term string, coefficient double").write.mode(
        "overwrite").parquet(job_store(spark, root, "logistic_coefficients"))
    return scored


def train_forest_direction(spark: SparkSession, root: str) -> DataFrame:
    """Fit a random forest; return feature importances and write its test
    predictions as a side table."""
    rows = ModelData(spark, root).rows()
    model, scored = train_and_score(
        rows, RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=50,
                                     maxDepth=6, seed=SEED), GBT_FEATURES)
    scored.write.mode("overwrite").parquet(job_store(spark, root, "forest_predictions"))
    importances = model.stages[-1].featureImportances.toArray()
    total = float(importances.sum()) or 1.0
    return spark.createDataFrame(
        [(f, float(v) / total) for f, v in zip(GBT_FEATURES, importances)],
        "feature string, importance double")


def cross_validate_direction(spark: SparkSession, root: str) -> DataFrame:
    """Tree depth of the boosted model chosen by instrument-grouped CV."""
    return cross_validate_depth(ModelData(spark, root).rows())


def stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The prediction store: the predictions of ``root`` and all that daily
    runs have appended since."""
    first = MarketTables(spark, root).model_predictions
    appended = read_if_present(spark, job_store(spark, root, "predictions"))
    return first if appended is None else first.unionByName(appended)


def score_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """Score each instrument's latest feature row with the stored model and
    append the forecasts to the prediction store.  Without a stored model one is
    trained first."""
    store = job_store(spark, root, "models")
    if load_model(store, GBT_MODEL_NAME) is None:
        train_boosted_direction(spark, root)
    model, version = load_model(store, GBT_MODEL_NAME)
    d = FeatureData(spark, root)
    rows = raw_feature_rows(d.features())
    latest = (latest_per_key(rows, ["instrument_id"], ["trade_date"])
              .join(categories(d.prices.instruments), "instrument_id"))
    next_id = stored_predictions(spark, root).agg(F.max("prediction_id")).scalar()
    out = stage(prob_and_class(model.transform(latest)).select(
        (F.coalesce(next_id, F.lit(0)) + 1 + F.monotonically_increasing_id()).alias("prediction_id"),
        F.lit(GBT_MODEL_NAME).alias("model_name"), F.lit(version).alias("model_version"),
        "instrument_id", F.col("trade_date").alias("as_of_date"),
        F.col("predicted_up").cast("int"), "prob_up",
        F.current_timestamp().alias("created_at")))
    out.write.mode("append").parquet(job_store(spark, root, "predictions"))
    return out


def publish_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the forecasts of the last daily run with the model's record on
    each instrument, as the table that the dashboard reads.

    The record counts the forecasts of all versions of the model that have an
    outcome.  The table is replaced and returned as read back."""
    store = stored_predictions(spark, root)
    last_run = F.col("created_at") == store.where(F.col("model_name") == GBT_MODEL_NAME).agg(F.max("created_at")).scalar()
    current = store.where((F.col("model_name") == GBT_MODEL_NAME) & last_run)
    past = PredictionData(spark, root)
    past.tables.use("model_predictions", store.where(F.col("model_name") == GBT_MODEL_NAME))
    past.prices.staged("adjusted")
    record = (past.outcomes().where(F.col("match").isNotNull()).groupBy("instrument_id")
              .agg(F.count(F.lit(1)).alias("evaluated"), F.count_if("match").alias("successes")))
    published = (current.join(past.tables.instruments.select("instrument_id", "symbol"), "instrument_id")
                 .join(record, "instrument_id", "left").fillna(0, ["evaluated", "successes"])
                 .select("instrument_id", "symbol", "as_of_date", "prediction_id", "predicted_up", "prob_up",
                         "evaluated", "successes", F.try_divide("successes", "evaluated").alias("hit_rate")))
    path = job_store(spark, root, "published_forecasts")
    published.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def boosted_return_regression(spark: SparkSession, root: str) -> DataFrame:
    """Boosted regression trees forecasting the next bar's return, scored on test rows."""
    d = ModelData(spark, root)
    rets = d.returns().select("instrument_id", F.col("trade_date").alias("next_date"),
                                     F.col("ret").alias("target"))
    rows = (d.scaled().join(d.assignment().select("instrument_id", "trade_date", "next_date"),
                            ["instrument_id", "trade_date"])
            .join(rets, ["instrument_id", "next_date"])
            .where(F.col("target").isNotNull())
            .fillna(0.0, subset=Z_FEATURES))
    return fit_return_regression(stage(rows))


def fit_return_regression(rows: DataFrame) -> DataFrame:
    train = in_key_order(rows.where(F.col("split") == "train"), ["instrument_id", "trade_date"])
    test = rows.where(F.col("split") == "test")
    model = fit_pipeline(GBTRegressor(labelCol="target", featuresCol="features", maxIter=40,
                                      maxDepth=4, seed=SEED), train, Z_FEATURES)
    return model.transform(test).select("instrument_id", "trade_date", "target",
                                        F.col("prediction").alias("forecast"))


def instrument_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of instruments by return profile; centres and WCSS are written."""
    p = PriceData(spark, root)
    betas = market_regression(market_pairs(p.valid_returns(), p.instruments))
    points, cols = kmeans_profiles(p.valid_returns(), betas)
    assigned, centres, wcss = stable_kmeans(stage(points), cols)
    side = job_store(spark, root, "clusters")
    centres.write.mode("overwrite").parquet(f"{side}/centres")
    wcss.write.mode("overwrite").parquet(f"{side}/wcss")
    return assigned.select("instrument_id", "cluster")


def feature_principal_components(spark: SparkSession, root: str) -> DataFrame:
    """Principal components of the standardised features with explained variance."""
    return principal_components(ModelData(spark, root).scaled(), Z_FEATURES)


# --------------------------------------------------- DuckDB statements

LABEL_CTES = f"""{PRICE_CTES},
labels AS (
  SELECT a.instrument_id, a.trade_date,
         (SELECT min(c.cal_date) FROM exchange_calendar c
          WHERE c.exchange = i.exchange AND c.is_open AND c.cal_date > a.trade_date) AS next_date,
         a.adjusted_close
  FROM adjusted a LEFT JOIN instruments i USING (instrument_id)),
labelled AS (
  SELECT l.instrument_id, l.trade_date, l.next_date,
         CASE WHEN n.adjusted_close IS NOT NULL
              THEN CAST(n.adjusted_close > l.adjusted_close AS INTEGER) END AS label
  FROM labels l LEFT JOIN adjusted n
    ON n.instrument_id = l.instrument_id AND n.trade_date = l.next_date)
"""

DIRECTION_LABELS_SQL = f"WITH {LABEL_CTES} SELECT * FROM labelled"

SPLIT_SQL = f"""WITH {LABEL_CTES}
SELECT instrument_id, trade_date, label,
       CASE WHEN next_date < DATE '2023-10-02' THEN 'train' ELSE 'test' END AS split
FROM labelled
WHERE label IS NOT NULL AND (next_date < DATE '2023-10-02' OR trade_date >= DATE '2023-10-02')
"""

CATEGORY_INDEX_SQL = """
WITH inst AS (SELECT instrument_id, listed_on, coalesce(sector, 'unknown') AS sector, exchange,
                     asset_class FROM instruments),
fit AS (SELECT * FROM inst WHERE listed_on < DATE '2023-10-02'),
s AS (SELECT sector AS v, row_number() OVER (ORDER BY sector) - 1 AS ix
      FROM (SELECT DISTINCT sector FROM fit)),
e AS (SELECT exchange AS v, row_number() OVER (ORDER BY exchange) - 1 AS ix
      FROM (SELECT DISTINCT exchange FROM fit)),
a AS (SELECT asset_class AS v, row_number() OVER (ORDER BY asset_class) - 1 AS ix
      FROM (SELECT DISTINCT asset_class FROM fit))
SELECT i.instrument_id,
       CAST(coalesce(s.ix, (SELECT count(*) FROM s)) AS INTEGER) AS sector_index,
       CAST(coalesce(e.ix, (SELECT count(*) FROM e)) AS INTEGER) AS exchange_index,
       CAST(coalesce(a.ix, (SELECT count(*) FROM a)) AS INTEGER) AS asset_class_index
FROM inst i LEFT JOIN s ON s.v = i.sector LEFT JOIN e ON e.v = i.exchange
LEFT JOIN a ON a.v = i.asset_class
"""
