import math

import pytest
from pyspark.sql import functions as F

from carelens.functions.columns import class_probability
from carelens.plans import billing_models as bm


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    frame = bm.labelled_frame(spark, sf001).persist()
    return frame, bm.propensity_pipeline().fit(frame)


def test_export_tables_reproduce_probabilities(spark, fitted):
    frame, model = fitted
    terms, levels = bm.export_tables(spark, model, frame)
    t = {r.term: (r.coefficient, r.scale) for r in terms.collect()}
    out = model.transform(frame).select("raw_features", class_probability("probability", 1).alias("p")).collect()
    from carelens.operators.models import feature_slot_names
    names = bm.term_names(feature_slot_names(model.transform(frame.limit(1)), "raw_features"))
    assert len(t) == len(names) + 1
    for r in out[:200]:
        x = r.raw_features.toArray()
        m = t["intercept"][0] + sum(t[n][0] * v / t[n][1] for n, v in zip(names, x))
        assert 1 / (1 + math.exp(-m)) == pytest.approx(r.p, abs=1e-9)
    assert levels.where("column = 'accounttype'").count() > 0


def test_saved_model_scores_like_fitted(spark, fitted, tmp_path):
    from carelens.operators.models import save_and_reload
    frame, model = fitted
    again = save_and_reload(model, str(tmp_path / "m"))
    a = {r.call_id: r.score for r in bm.score(model, frame, ["call_id"]).collect()}
    b = {r.call_id: r.score for r in bm.score(again, frame, ["call_id"]).collect()}
    assert all(abs(a[k] - b[k]) <= 1e-12 for k in a)


def test_gains_laws(spark, sf001):
    rows = sorted(bm.billing_propensity_gains(spark, sf001).collect())
    assert [r.decile for r in rows] == list(range(1, 21))
    sizes = [r.n_records for r in rows]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    mins = [r.minProb for r in rows]
    assert mins == sorted(mins)


def test_batch_scoring_rows(spark, sf001):
    scored = bm.billing_batch_scoring(spark, sf001)
    frame = bm.labelled_frame(spark, sf001)
    assert scored.count() == frame.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_cross_val_auc_laws(spark, sf001):
    rows = bm.billing_cross_val_auc(spark, sf001).collect()
    assert sum(r.n for r in rows) == bm.labelled_frame(spark, sf001).count()
    assert all(0 <= r.auc <= 1 for r in rows)


def test_forest_importance_laws(spark, sf001):
    rows = bm.billing_forest_importance(spark, sf001).collect()
    assert len(rows) == len(bm.CATEGORY_COLUMNS) + len(bm.TREE_NUMERICS)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
