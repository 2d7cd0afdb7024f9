"""Forecast evaluation jobs against DuckDB statements and hand-made cases."""

import pytest
from tidemark.plans import predictions as PR
from tests.oracle import assert_same, data_root, duckdb_result

CASES = [
    (PR.latest_predictions, PR.CURRENT_PREDICTIONS_SQL, PR.PREDICTION_KEYS),
    (PR.actual_vs_predicted, PR.OUTCOMES_SQL, PR.PREDICTION_KEYS),
    (PR.evaluate_predictions, PR.MODEL_SCORES_SQL, PR.MODEL_KEYS),
    (PR.confusion_matrix_by_model, PR.CONFUSION_LONG_SQL,
     PR.MODEL_KEYS + ["actual", "predicted"]),
    (PR.prediction_outcomes, PR.OUTCOME_COUNTS_SQL, PR.MODEL_KEYS + ["exchange"]),
    (PR.classification_scores_by_sector, PR.SECTOR_SCORES_SQL, PR.MODEL_KEYS + ["sector"]),
    (PR.roc_curve_by_model, PR.ROC_SQL, PR.MODEL_KEYS + ["threshold"]),
    (PR.accuracy_trend, PR.WEEKLY_ACCURACY_SQL, PR.MODEL_KEYS + ["week_start"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, key):
    root = data_root(scale)
    assert_same(job(spark, root), duckdb_result(root, sql), key, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_independence_statistic_matches_sql(spark, scale):
    root = data_root(scale)
    got = PR.prediction_independence_test(spark, root).drop("p_value")
    assert_same(got, duckdb_result(root, PR.INDEPENDENCE_SQL), PR.MODEL_KEYS)


GOLDEN_ACTUAL = [1, 1, 0, 1, 1, 0, 1, 0, 0, 0]
GOLDEN_SCORE = [0.9, 0.8, 0.7, 0.6, 0.4, 0.4, 0.3, 0.2, 0.1, 0.1]


def test_published_panel_is_replaced_on_rerun(spark, tmp_path):
    root = data_root("sf0.01")
    panel = PR.evaluate_predictions(spark, root)
    path = str(tmp_path / "panel")
    first = PR.publish_panel(panel, path).collect()
    again = PR.publish_panel(panel, path).collect()
    assert sorted(first) == sorted(again) == sorted(panel.collect())
