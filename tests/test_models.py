"""Model jobs: labels, split and encodings against DuckDB; trained models
against planted rules on copies of the real feature rows; PCA and k-means
against NumPy and their defining properties."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import functions as F
from tidemark.plans import models as MO
from tests.oracle import assert_same, data_root, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (MO.direction_labels, MO.DIRECTION_LABELS_SQL, ["instrument_id", "trade_date"]),
    (MO.train_test_assignment, MO.SPLIT_SQL, ["instrument_id", "trade_date"]),
    (MO.encode_categories, MO.CATEGORY_INDEX_SQL, ["instrument_id"]),
], ids=["direction_labels", "train_test_assignment", "encode_categories"])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key)


@pytest.fixture(scope="module")
def model_rows(spark):
    return MO.ModelData(spark, data_root("sf0.01")).rows()


def _auc(scored):
    return MO.area_under_roc(scored.withColumn("g", F.lit(1)), ["g"]).first()["auc"]


def test_scaled_train_features_have_zero_mean_unit_deviation(spark):
    scaled = MO.scale_features(spark, data_root("sf0.01"))
    stats = scaled.where("split = 'train'").agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(MO.Z_FEATURES)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(MO.Z_FEATURES)]).first()
    for i in range(4):
        assert abs(stats[f"m{i}"]) < 1e-9 and stats[f"s{i}"] == pytest.approx(1.0)


def test_boosted_model_learns_planted_rule(model_rows):
    planted = model_rows.withColumn("label", (F.col("z_rsi_14") > 0).cast("int"))
    _, scored = MO.train_and_score(planted, MO.gbt_classifier(), MO.GBT_FEATURES)
    assert scored.count() == model_rows.where("split = 'test'").count()
    assert _auc(scored) >= 0.95
    bad = scored.where("prob_up < 0 OR prob_up > 1 OR predicted_up != CAST(prob_up >= 0.5 AS INT)")
    assert bad.count() == 0
    _, again = MO.train_and_score(planted, MO.gbt_classifier(), MO.GBT_FEATURES)
    a = {(r.instrument_id, r.trade_date): r.prob_up for r in scored.collect()}
    assert all(a[(r.instrument_id, r.trade_date)] == r.prob_up for r in again.collect())


def test_logistic_model_learns_planted_rule(model_rows):
    planted = model_rows.withColumn(
        "label", ((F.col("z_ret_1d") + F.col("z_rsi_14")) > 0).cast("int"))
    _, scored = MO.train_and_score(
        planted, LogisticRegression(labelCol="label", featuresCol="features"), MO.Z_FEATURES)
    assert _auc(scored) >= 0.95


def test_forest_ranks_planted_feature_first(spark, model_rows):
    planted = model_rows.withColumn("label", (F.col("z_macd_hist") > 0).cast("int"))
    model, _ = MO.train_and_score(
        planted, RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30,
                                        seed=MO.SEED), MO.GBT_FEATURES)
    imp = model.stages[-1].featureImportances.toArray()
    assert abs(imp.sum() - 1) < 1e-9 and (imp >= 0).all()
    assert MO.GBT_FEATURES[int(np.argmax(imp))] == "z_macd_hist"


def test_return_regression_recovers_planted_target(model_rows):
    planted = model_rows.withColumn("target", 0.01 * F.col("z_rsi_14"))
    out = MO.fit_return_regression(planted).toPandas()
    resid = ((out.target - out.forecast) ** 2).sum()
    total = ((out.target - out.target.mean()) ** 2).sum()
    assert 1 - resid / total >= 0.9


def test_return_regression_does_not_depend_on_partitioning(model_rows):
    planted = model_rows.withColumn("target", 0.01 * F.col("z_rsi_14"))
    first, second = (MO.fit_return_regression(planted.repartition(n)).toPandas()
                     .sort_values(["instrument_id", "trade_date"]).forecast.to_numpy() for n in (3, 7))
    assert np.allclose(first, second, rtol=0, atol=1e-12)


def test_cross_validation_chooses_the_depth_that_a_rule_needs(model_rows):
    planted = model_rows.withColumn(
        "label", ((F.col("z_rsi_14") > 0) != (F.col("z_ret_1d") > 0.3)).cast("int"))
    rows = {r.max_depth: r for r in MO.cross_validate_depth(planted, depths=(1, 3), folds=2).collect()}
    assert rows[3].chosen and not rows[1].chosen and rows[3].mean_auc > rows[1].mean_auc
    assert all(r.mean_auc == pytest.approx(np.mean(r.fold_aucs)) and len(r.fold_aucs) == 2 for r in rows.values())


def test_folds_do_not_depend_on_partitioning(model_rows):
    a = MO.grouped_folds(model_rows.repartition(7)).select("instrument_id", "fold").distinct()
    b = MO.grouped_folds(model_rows.coalesce(1)).select("instrument_id", "fold").distinct()
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("instrument_id").count().where("count > 1").count() == 0


def test_principal_components_match_numpy(spark):
    scaled = MO.scale_features(spark, data_root("sf0.01"))
    got = MO.principal_components(scaled, MO.Z_FEATURES).toPandas()
    x = scaled.dropna(subset=MO.Z_FEATURES).select(*MO.Z_FEATURES).toPandas().to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    assert got.groupby("component").explained_ratio.first().sum() == pytest.approx(1.0)
    for comp, j in enumerate(order, start=1):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        loads = got[got.component == comp].set_index("feature").loc[MO.Z_FEATURES, "loading"]
        assert np.allclose(loads.to_numpy(), v, atol=1e-6)
        assert np.linalg.norm(loads) == pytest.approx(1.0)


def test_clusters_are_a_stable_point(spark):
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(c, 0.3, size=(40, 3)) for c in range(5)])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)],
                               "instrument_id long, a double, b double, c double")
    assigned, centres, _ = MO.stable_kmeans(df, ["a", "b", "c"], k=5)
    pdf = assigned.toPandas()
    cents = pdf.groupby("cluster")[["a", "b", "c"]].mean()
    assert len(cents) == 5
    d = ((pdf[["a", "b", "c"]].to_numpy()[:, None, :] - cents.to_numpy()[None]) ** 2).sum(-1)
    assert (cents.index.to_numpy()[d.argmin(1)] == pdf.cluster.to_numpy()).all()


def test_instruments_are_nearest_to_their_own_cluster(spark):
    root = data_root("sf0.01")
    prices = MO.PriceData(spark, root)
    returns = prices.valid_returns()
    points, cols = MO.kmeans_profiles(returns, MO.market_regression(MO.market_pairs(returns, prices.instruments)))
    points = points.toPandas()
    got = MO.instrument_clusters(spark, root).toPandas().merge(points, on="instrument_id")
    assert len(got) == len(points) and set(got.cluster) == set(range(5))
    x, centres = got[cols].to_numpy(), got.groupby("cluster")[cols].mean().to_numpy()
    far = ((x[:, None, :] - centres) ** 2).sum(-1)
    assert np.allclose(far[np.arange(len(got)), got.cluster], far.min(axis=1))


def test_scaled_features_read_staged_rows_only(spark):
    """Fitting and applying the scaling must not compute the features again."""
    root = data_root("sf0.001")
    files = MO.ModelData(spark, root).scaled().inputFiles()
    assert files and not [f for f in files if root in f]


def test_labels_and_returns_start_from_stored_closes(spark):
    data = MO.ModelData(spark, data_root("sf0.001"))
    for found in (data.labels(), data.returns()):
        assert not any("daily_prices" in file for file in found.inputFiles())
