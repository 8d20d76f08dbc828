import pytest
from carelens.plans import billing_frame as bf
from carelens.plans import fixed_score as fs
from tests.oracle import assert_same, duck

CASES = [
    (fs.fixed_score_gains, fs.FIXED_SCORE_GAINS_SQL),
    (fs.fixed_score_binary_metrics, fs.FIXED_SCORE_BINARY_METRICS_SQL),
    (fs.fixed_score_confusion, fs.FIXED_SCORE_CONFUSION_SQL),
    (fs.fixed_score_class_metrics, fs.FIXED_SCORE_CLASS_METRICS_SQL),
    (fs.fixed_score_overfit_gap, fs.FIXED_SCORE_OVERFIT_GAP_SQL),
    (fs.fixed_score_roc_auc, fs.FIXED_SCORE_ROC_AUC_SQL),
    (fs.fixed_score_roc_curve, fs.FIXED_SCORE_ROC_CURVE_SQL),
    (bf.billing_model_frame, bf.BILLING_MODEL_FRAME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck(data_dir, sql))
